"""Test the output files and failure recovery of the end-to-end jobs."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from tests.support import rows_of
from tillstar.plans.dashboard import PLACEHOLDER, dashboard_page
from tillstar.plans.load import load_star_schema, open_warehouse
from tillstar.quality.constraints import check_constraints
from tillstar.queries import dashboard
from tillstar.reports.channels import SLICES
from tillstar.sources.files import IncompleteOutputError, require_complete, write_text
from tillstar.warehouse.slicing import slice_star


def flatten_scalars(node, path=()):
    if isinstance(node, dict | list):
        for key, child in node.items() if isinstance(node, dict) else enumerate(node):
            yield from flatten_scalars(child, (*path, str(key)))
    else:
        is_number = isinstance(node, int | float | Decimal)
        yield "/".join(path), float(node) if is_number else None, (
            None if is_number else node
        )


def test_dashboard_page_embeds_json_with_markup_escaped(spark, tmp_path):
    # This synthetic product name would close the page's script tag if embedded unescaped.
    document = {"name": "</script><b>"}
    template = tmp_path / "template.html"
    output_dir = str(tmp_path)
    template.write_text(f"<script>const data = {PLACEHOLDER};</script>")
    with pytest.raises(IncompleteOutputError):
        dashboard_page(spark, output_dir, str(template))
    write_text(spark, f"{output_dir}/dashboard/dashboard.json", json.dumps(document))
    with pytest.raises(ValueError, match="is not a page"):
        dashboard_page(spark, output_dir, f"{output_dir}/absent.html")
    dashboard_page(spark, output_dir, str(template))
    page = (tmp_path / "dashboard/dashboard.html").read_text(encoding="utf-8")
    embedded_json = page.removeprefix("<script>const data = ").removesuffix(
        ";</script>"
    )
    assert "<" not in embedded_json and json.loads(embedded_json) == document
