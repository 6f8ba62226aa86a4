"""A declarative chat template that defines each role's markers and allowed transitions.

Every marker is a *control string*. In message text, the first character of a control string is
escaped as a numeric character reference (`</s>` becomes `&#60;/s>`), as is the `&` of a literal
`&#`. Escaping is lossless and prevents message text from being parsed as a marker.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHAR_REFERENCE_PREFIX = "&#"


@dataclass(frozen=True)
class Role:
    """A role's markers, loss flags and allowed transitions in the conversation state machine."""

    opening: str
    closing: str
    followed_by: Collection[str] = ()
    may_start: bool = False
    may_end: bool = False
    text_loss: bool = False
    closing_loss: bool = False


def _to_char_reference(character: str) -> str:
    return f"{_CHAR_REFERENCE_PREFIX}{ord(character)};"


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _build_marker_pattern(markers: Collection[str]) -> str:
    return "|".join(map(re.escape, markers))


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and role definitions for formatting and parsing conversations.

    A turn with an undeclared role fails validation but is still rendered, with the role name
    between the first two `other_markers` and the text before the third.
    """

    begin: str
    roles: Mapping[str, Role]
    other_markers: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self) -> None:
        openings = [role.opening for role in self.roles.values()] + [
            self.other_markers[0]
        ]
        if len(set(openings) - {self.begin, ""}) < len(openings) or not all(
            self._closings
        ):
            raise ValueError("every role needs an opening of its own, and a closing")
        if any(re.search(r"[&#;]|^\d", marker) for marker in self.control_strings):
            raise ValueError(
                "markers may not hold '&', '#' or ';', nor start with a digit"
            )
        for left, right in product(self.control_strings, repeat=2):
            has_overlap = any(right.startswith(left[i:]) for i in range(1, len(left)))
            if has_overlap or (left != right and left in right):
                raise ValueError(f"the markers {left!r} and {right!r} overlap")

    @property
    def _closings(self) -> list[str]:
        return [role.closing for role in self.roles.values()] + [self.other_markers[2]]

    @property
    def control_strings(self) -> list[str]:
        openings = (role.opening for role in self.roles.values())
        return sorted(
            {self.begin, *self.other_markers, *openings, *self._closings} - {""}
        )

    def escape(self, text: Column) -> Column:
        reserved = [_CHAR_REFERENCE_PREFIX, *self.control_strings]
        return _replace_all(
            text, {x: _to_char_reference(x[0]) + x[1:] for x in reserved}
        )

    def unescape(self, text: Column) -> Column:
        reserved = [*self.control_strings, _CHAR_REFERENCE_PREFIX]
        return _replace_all(text, {_to_char_reference(x[0]): x[0] for x in reserved})

    def setting(self, role: Column, field: str) -> Column:
        """Look up a `Role` field for a column of role names; null for undeclared roles."""

        def to_literal(value: object) -> Column:
            is_scalar = isinstance(value, (str, bool))
            return (
                F.lit(value)
                if is_scalar
                else F.lit(sorted(value)).cast("array<string>")
            )

        entries = (
            (F.lit(key), to_literal(getattr(x, field))) for key, x in self.roles.items()
        )
        return F.try_element_at(
            F.create_map(*(x for entry in entries for x in entry)), role
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of `role` and `text` structs."""
        marker_to_role = {role.opening: name for name, role in self.roles.items()}
        prefix, suffix = map(re.escape, self.other_markers[:2])
        turn_pattern = f"(?s)(?:({_build_marker_pattern(marker_to_role)})|{prefix}(.*?){suffix})(.*?)(?:{_build_marker_pattern(self._closings)})"
        captures = [
            F.regexp_extract_all(formatted, F.lit(turn_pattern), group).alias(field)
            for group, field in enumerate(("opening", "spelled", "text"), start=1)
        ]

        def parse_turn(match: Column) -> Column:
            role_map = F.create_map(
                *(F.lit(x) for entry in marker_to_role.items() for x in entry)
            )
            fallback_role = self.unescape(match.spelled)
            role = F.coalesce(F.try_element_at(role_map, match.opening), fallback_role)
            return F.struct(role.alias("role"), self.unescape(match.text).alias("text"))

        return F.transform(F.arrays_zip(*captures), parse_turn)


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]", followed_by=["user"], may_start=True),
        "user": Role("[INST]", "[/INST]", followed_by=["assistant"], may_start=True),
        "assistant": Role(
            "[REPLY]", "</s>", ["user", "tool"], may_end=True, text_loss=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=["assistant", "tool"]),
    },
)
