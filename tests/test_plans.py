"""Physical plans keep filters at the scan, read only needed columns and avoid Python where possible."""

import contextlib
import io

from ferry.jobs import changelog, extract, sync


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_table_filter_reaches_the_scan(spark, small):
    p = plan(changelog.latest_row_per_key(spark, small))
    assert "PushedFilters: [IsNotNull(schema_name), IsNotNull(table_name), EqualTo(schema_name,public), EqualTo(table_name,locations)]" in p


def test_stripped_columns_are_never_read(spark, small):
    p = plan(extract.strip_metadata(spark, small))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "_sdc_" not in read and "notes" in read


def test_dedupe_reads_only_needed_columns(spark, small):
    p = plan(changelog.transaction_summary(spark, small))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "new_row" not in read and "old_key" not in read


def test_column_transform_and_sql_types_stay_in_the_jvm(spark, small):
    for df in (extract.transform_rows(spark, small), extract.override_types(spark, small), extract.filter_rows(spark, small)):
        p = plan(df)
        assert "Python" not in p and "ArrowEvalPython" not in p


def test_resume_filter_is_pushed(spark, small):
    p = plan(sync.resume_from_bookmark(spark, small))
    assert "GreaterThan(lsn," in p
