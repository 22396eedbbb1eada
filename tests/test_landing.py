"""Tests for landed files, their manifest and sheet folders, including on storage only Spark can access.

All downloads are synthetic, and some are intentionally corrupted.
"""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from packhouse.cli import discover_queries, main
from packhouse.jobs import intake, landing, scanning
from packhouse.plans.plain_sql import build_sql_statement
from packhouse.sources import whole_files
from tests.builders import (
    make_round,
    make_sheet_csv,
    append_to_tables,
    make_export,
    make_exports_df,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.stopping import stopped_at

QUERIES = discover_queries()
FILE_QUERIES = [
    "scan_exports",
    "scan_responses",
    "land_downloads",
    "sheet_handover",
    "reprice_reports",
]
FILE_QUERIES += ["basket_round_reports", "wide_round_reports", "window_round_reports"]

TEXTS = [
    'a,"b\nc"\r',
    "\N{BYTE ORDER MARK}é,🍅\r\n",
    "same\n",
    "same\n",
    "",
    "\n",
    "\n\n",
    '"cut',
    "\0",
    None,
]


def get_landed_file_mtimes(output: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(output, "landed").rglob("part-*")
    }


@pytest.fixture
def listed(monkeypatch) -> list[str]:
    """Record every path under a landing directory that Spark is asked to list or read."""
    original_load, paths = DataFrameReader.load, []

    def recording_load(reader, source):
        paths.extend(
            path
            for path in ([source] if isinstance(source, str) else source)
            if "/landed" in path
        )
        return original_load(reader, source)

    monkeypatch.setattr(DataFrameReader, "load", recording_load)
    return paths


@pytest.mark.parametrize("files_at_once", [4, 50])
def test_each_download_lands_as_one_file_and_round_trips(
    spark, tmp_path, monkeypatch, files_at_once
):
    monkeypatch.setattr(whole_files, "FILES_AT_ONCE", files_at_once)
    output = str(tmp_path / "50% of a hub")
    exports_df = make_exports_df(
        spark,
        *(
            make_export(export_id, 2, text, 3)
            for export_id, text in enumerate(TEXTS, -2)
        ),
    )
    landing.land(exports_df.union(exports_df), output)

    manifest_df = landing.manifest_table(spark, output).read()
    assert collect_sorted_rows(
        landing.open_downloads(manifest_df, output)
    ) == collect_sorted_rows(exports_df)
    *entries, null_text_entry = collect_sorted_rows(
        manifest_df, "export_id", "n_bytes", "sha256", "path"
    )
    for (_, n_bytes, digest, path), data in zip(
        entries, map(str.encode, TEXTS[:-1]), strict=True
    ):
        assert (n_bytes, digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert Path(output, path).read_bytes() == data.removesuffix(b"\n") + b"\n"
    assert null_text_entry[1:] == (None, None, None) and len(
        get_landed_file_mtimes(output)
    ) == len(entries)


def test_rerun_or_restart_lands_only_exports_missing_from_manifest(
    spark, output, listed
):
    def land_exports(*export_ids):
        landing.land(
            make_exports_df(
                spark,
                *(
                    make_export(export_id, 1, str(export_id))
                    for export_id in export_ids
                ),
            ),
            output,
        )
        return collect_sorted_rows(
            landing.manifest_table(spark, output).read(), "export_id", "landed_in_run"
        )

    assert land_exports() == [] and land_exports(5, 7) == [(5, 1), (7, 1)]
    mtimes_before = get_landed_file_mtimes(output)
    with stopped_at("manifest"):
        land_exports(5, 6, 7)
    listed.clear()
    assert (
        land_exports(1, 5, 6, 7)
        == land_exports(1, 5, 6, 7)
        == [(1, 2), (5, 1), (6, 2), (7, 1)]
    )
    assert (
        listed == [f"{output}/landed/version=3/load=run"]
        and mtimes_before.items() <= get_landed_file_mtimes(output).items()
    )


def test_download_with_null_text_is_quarantined_as_empty(spark, output):
    landing.land(make_exports_df(spark, make_export(1, 1, None)), output)
    scanning.scan_new_files(spark, output)
    assert collect_sorted_rows(
        intake.read_quarantine(spark, output), "export_id", "status"
    ) == [(1, "empty")]
    assert collect_sorted_rows(scanning.records_table(spark, output).read()) == []


@pytest.mark.parametrize(
    ("content", "error"), [(b"9\n", "has changed"), (b"", "still have any content")]
)
def test_reading_tampered_file_raises(spark, output, content, error):
    landing.land(make_exports_df(spark, make_export(1, 1, "1\n")), output)
    [path] = get_landed_file_mtimes(output)
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises((PySparkException, OSError), match=error):
        landing.open_downloads(
            landing.manifest_table(spark, output).read(), output
        ).collect()


def test_repair_relands_only_missing_and_modified_files(
    spark, tmp_path, output, capsys
):
    texts = ["lost\n", "rotten\n", "edited\n", "sound\n", None]
    exports = [make_export(export_id, 1, text) for export_id, text in enumerate(texts)]
    tables_dir = append_to_tables(tmp_path / "tables", form_exports=exports)
    manifest = landing.manifest_table(spark, output)
    main(["land", tables_dir, output])
    missing_path, corrupted_path, edited_path, _ = sorted(
        get_landed_file_mtimes(output)
    )
    missing_path.unlink()
    for path in (corrupted_path, edited_path):
        path.write_bytes(b"spoilt\n")
    edited_path.with_name(f".{edited_path.name}.crc").unlink()

    main(["land", tables_dir, output, "--repair"])
    assert "Found 3 damaged files" in capsys.readouterr().out
    assert collect_sorted_rows(manifest.read(), "export_id", "landed_in_run") == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 1),
    ]
    assert collect_sorted_rows(
        landing.open_downloads(manifest.read(), output)
    ) == collect_sorted_rows(make_exports_df(spark, *exports))


def test_scan_reads_only_new_files_and_restarts_without_duplicates(
    spark, tmp_path, output, listed, capsys
):
    tables_dir = append_to_tables(
        tmp_path / "tables",
        form_exports=[make_export(1, 1, "a\n1"), make_export(2, 1, '"cut')],
    )
    with stopped_at("scanned_files"):
        QUERIES["scan_responses"](spark, tables_dir, output)
    assert collect_sorted_rows(
        QUERIES["scan_responses"](spark, tables_dir, output), "export_id", "cell"
    ) == [(1, "1")]

    listed.clear()
    main(
        [
            "land",
            append_to_tables(
                tmp_path / "tables", form_exports=[make_export(0, 1, "b\n2")]
            ),
            output,
        ]
    )
    assert "Landed 1 new" in capsys.readouterr().out
    assert collect_sorted_rows(
        QUERIES["scan_responses"](spark, tables_dir, output), "export_id", "cell"
    ) == [(0, "2"), (1, "1")]
    assert len(listed) == 2 and all("/version=2/" in path for path in listed)
    listed.clear()
    assert (
        QUERIES["scan_exports"](spark, tables_dir, output).count() == 4 and listed == []
    )
    assert collect_sorted_rows(
        intake.read_quarantine(spark, output), "export_id", "status"
    ) == [(2, "malformed")]


def test_report_rebuild_reads_only_current_file_per_round(
    spark, tmp_path, output, listed
):
    sheets = [
        make_sheet_csv(["Ana", "1", ""]),
        make_sheet_csv(["Ana", "2", ""]),
        '"cut off',
    ]
    exports = [
        make_export(export_id, 1, sheet, hour=export_id)
        for export_id, sheet in enumerate(sheets)
    ]
    tables_dir = append_to_tables(
        tmp_path / "tables", form_rounds=[make_round(1)], form_exports=exports
    )
    first_run_rows = collect_sorted_rows(
        QUERIES["wide_round_reports"](spark, tables_dir, output)
    )
    listed.clear()
    assert (
        collect_sorted_rows(QUERIES["wide_round_reports"](spark, tables_dir, output))
        == first_run_rows
    )
    assert [Path(path).parent.name for path in listed] == ["export_id=1"]


@pytest.fixture(scope="module")
def on_a_mount(spark, awkward_tables, mounted, tmp_path_factory) -> dict:
    def assert_query_matches_sql(name: str, output: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, mounted(awkward_tables), output),
            build_sql_statement(name),
            awkward_tables,
        )

    with ThreadPoolExecutor(len(FILE_QUERIES)) as pool:
        return {
            name: pool.submit(
                assert_query_matches_sql, name, mounted(tmp_path_factory.mktemp(name))
            )
            for name in FILE_QUERIES
        }
