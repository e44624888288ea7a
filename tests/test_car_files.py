"""Tests for landing file ingestion, with sequential reference readers for comparison."""

import hashlib
import re
from datetime import datetime

from prepwright.plans.cars import landing, queries
from prepwright.plans.cars.listings import CAR_FIELDS
from prepwright.sources.datasets import CAR_FILES
from prepwright.sources.records import parse_objects
from prepwright.streaming.queries import stream_car_files_ingest
from tests import plain_readers
from tests.helpers import add_rows, get_physical_plan, collect_rows


def _read_numbered_records(data_dir, extension):
    return [
        {"file_id": file_id, "record_no": record_no, **car}
        for _, file_id, cars in plain_readers.parse_files(data_dir, extension)
        for record_no, car in (cars or {}).items()
    ]


def test_parses_json_lines_strictly_without_python_udfs(spark, tmp_path):
    long_decimal = "1" * 50 + ".5"
    lines = [
        "{1:2}",
        '{"price":NaN}',
        '{"a":"\t"}',
        "{}]",
        '{"price":1 2}',
        '{"a":"x',
        "{}//",
    ]
    lines += [
        f' {{"price":{long_decimal},"fuel":"\\\\","x":"{"a\\n" * 50_000}"}}',
        '{"price":0.0000001}',
    ]
    add_rows(
        tmp_path, CAR_FILES, [{"path": "a.json", "content": "\n".join(lines).encode()}]
    )
    parsed_df = parse_objects(
        CAR_FILES.table(spark, str(tmp_path)), CAR_FIELDS, ["json"]
    )
    assert not re.search("Python|Arrow", get_physical_plan(parsed_df))
    expected = [
        *[("bad_line", None)] * 7,
        ("record", float(long_decimal)),
        ("record", 1e-7),
    ]
    assert parsed_df.select("outcome", "price").collect() == expected


def reference_narrowest_type(cells):
    if cells and all(
        plain_readers.parse_integer(cell, 64) is not None for cell in cells
    ):
        return "bigint"
    is_numeric = cells and all(
        plain_readers.parse_decimal(cell) is not None for cell in cells
    )
    return "double" if is_numeric else "string"


def test_mirror_handles_special_characters_and_skips_unsafe_paths(
    spark, tmp_path, reported
):
    copied = ["_a/.b", ".c.crc", "%41 +#?*[:", "e\u0301/é.gz", "both/x", "back\\slash"]
    skipped = ["../out", "a//b", "/root", "a/./b", "both", "nul\0", "n" * 256]
    rows = [
        {
            "file_id": n,
            "path": f"in/{path}",
            "modified_at": datetime(2025, 2, 1),
            "content": b"new",
        }
        for n, path in enumerate(copied + skipped)
    ]
    rows.append(
        rows[0]
        | {"file_id": 99, "modified_at": datetime(2025, 1, 1), "content": b"old"}
    )
    source = add_rows(tmp_path, CAR_FILES, rows)
    mirror_dir = tmp_path / "a mirror"
    for _ in range(2):
        listing = collect_rows(
            landing.mirror_prefix(spark, source, "in/", str(mirror_dir))
        )
        paths = sorted(row["path"] for row in listing)
        assert paths == sorted(f"file:{mirror_dir}/{path}" for path in copied)
        assert {(mirror_dir / path).read_bytes() for path in copied} == {b"new"}
        (mirror_dir / copied[0]).write_text("changed in between")
    assert sorted(
        row["relative_path"] for row in reported()["Skipped paths"]
    ) == sorted(skipped)
    assert not (tmp_path / "out").exists()


def test_reports_prefix_with_no_files(spark, tmp_path, reported):
    paths = ["landing/cars/", "landing/cars_old/a.csv"]
    add_rows(tmp_path, CAR_FILES, [{"path": path, "content": b""} for path in paths])
    assert queries.landing_file_listing(spark, str(tmp_path)).isEmpty()
    assert reported() == {"No files under the prefix": "landing/cars/"}
