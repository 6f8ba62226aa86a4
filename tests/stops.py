"""Fault injection: fail a job at a chosen step to test recovery on the next run."""


class SimulatedFailure(Exception):
    """Simulates a job being killed."""


def inject_failure_once(
    monkeypatch, target, name: str, when=lambda *_: True, after: bool = False
) -> None:
    """Raise `SimulatedFailure` before (or `after`) the first call whose arguments satisfy `when`."""
    original, failures = getattr(target, name), []

    def fail_once(*args, **kwargs):
        if failures or not when(*args):
            return original(*args, **kwargs)
        failures.append(name)
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure(name)

    monkeypatch.setattr(target, name, fail_once)
