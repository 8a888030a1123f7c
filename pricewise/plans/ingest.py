"""Jobs over the uploaded CSV text: header checks, strict ingest, quarantine, and the
end-to-end prediction job (CSV text in, one prediction file out)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..housing import HOME_COLUMNS
from ..operators import models
from ..operators.evaluate import submission_shape
from ..operators.versions import latest_rows
from ..session import fresh_dir
from ..sources import csv_lines
from ..sources.sinks import read_predictions, write_run
from ..sources.tables import CSV_LINES, catalog_spec, table


def check_csv_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each uploaded file's header against the declared names, as a strict load checks it."""
    return csv_lines.header_check(table(spark, root, CSV_LINES), catalog_spec(spark, root))


CHECK_CSV_HEADERS_SQL = (
    "WITH exp AS (SELECT list(column_name ORDER BY position) AS sold, "
    "list(column_name ORDER BY position) FILTER (WHERE in_unlabeled) AS listed FROM home_columns), "
    "h AS (SELECT file_name, CASE WHEN starts_with(file_name, 'listed/') THEN 'listed' ELSE 'sold' END AS kind, "
    "string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', ''), ',') AS names "
    "FROM home_csv_lines WHERE line_no = 1), "
    "j AS (SELECT h.*, CASE WHEN kind = 'listed' THEN exp.listed ELSE exp.sold END AS want FROM h, exp), "
    "m AS (SELECT file_name, kind, (SELECT MIN(i) FROM range(1, GREATEST(len(names), len(want)) + 1) t(i) "
    "WHERE names[i] IS DISTINCT FROM want[i]) AS fm FROM j) "
    "SELECT file_name, kind, CAST(fm AS INTEGER) AS first_mismatch, fm IS NULL AS header_ok FROM m")


def reject_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded data line that cannot be loaded, with the first reason that applies."""
    return csv_lines.rejected_lines(table(spark, root, CSV_LINES), catalog_spec(spark, root))


def _bad_sql(i: int, dtype: str) -> str:
    f = f"fields[{i + 1}]"
    cast = "INTEGER" if dtype == "int" else "BIGINT"
    return f"({f} IS NOT NULL AND NOT (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS {cast}) IS NOT NULL))"


def _reject_sql(kind: str) -> str:
    layout = [(n, t) for n, t in HOME_COLUMNS if kind == "sold" or n != "SalePrice"]
    bad = " OR ".join(_bad_sql(i, t) for i, (_, t) in enumerate(layout) if t in ("int", "bigint"))
    return (
        "SELECT file_name, line_no, line, "
        f"CASE WHEN len(fields) <> {len(layout)} THEN 'field_count' WHEN fields[1] IS NULL THEN 'missing_id' "
        f"WHEN {bad} THEN 'bad_integer' END AS reason FROM ("
        "SELECT *, list_transform(string_split(array_to_string(list_transform(string_split(body, '\"'), "
        "lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(31)) ELSE s END), ''), chr(31)), "
        "lambda f: CASE WHEN f IN ('', 'NA') THEN NULL ELSE f END) AS fields FROM ("
        "SELECT file_name, line_no, line, regexp_replace(line, chr(13) || '$', '') AS body FROM home_csv_lines "
        f"WHERE line_no > 1 AND starts_with(file_name, '{kind}/')) WHERE NOT regexp_full_match(body, '\\s*'))")


REJECT_MALFORMED_LINES_SQL = (
    f"SELECT file_name, line_no, reason, line FROM ({_reject_sql('sold')} UNION ALL {_reject_sql('listed')}) "
    "WHERE reason IS NOT NULL")


def ingest_sale_csv(spark: SparkSession, root: str) -> DataFrame:
    """Loadable lines of the uploaded sale files as typed rows (81 columns, file, line)."""
    return csv_lines.ingested_rows(table(spark, root, CSV_LINES), catalog_spec(spark, root), "sold")


def ingest_listing_csv(spark: SparkSession, root: str) -> DataFrame:
    """Loadable lines of the uploaded listing files as typed rows (80 columns, file, line)."""
    return csv_lines.ingested_rows(table(spark, root, CSV_LINES), catalog_spec(spark, root), "listed")


def _ingest_sql(kind: str) -> str:
    layout = [(n, t) for n, t in HOME_COLUMNS if kind == "sold" or n != "SalePrice"]
    cols = ", ".join(
        (f"fields[{i + 1}] AS \"{n}\"" if t == "string" else
         f"CAST(fields[{i + 1}] AS {'INTEGER' if t == 'int' else 'BIGINT'}) AS \"{n}\"")
        for i, (n, t) in enumerate(layout))
    inner = _reject_sql(kind).replace("SELECT file_name, line_no, line, CASE", "SELECT file_name, line_no, line, fields, CASE", 1)
    return f"SELECT {cols}, file_name, line_no FROM ({inner}) WHERE reason IS NULL"


INGEST_SALE_CSV_SQL = _ingest_sql("sold")
INGEST_LISTING_CSV_SQL = _ingest_sql("listed")


def predict_job(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The pricing flow end to end over uploaded CSV text.

    Sale files are scanned permissively (as Spark's CSV reader would read them), the tree is
    trained on every scanned sale row with missing numbers as 0, and every listing line with a
    key is scored; a key on several lines keeps the prediction of its last line (greatest
    file, then line number).  One headered ``Id,SalePrice`` file sorted by key is written
    under a new UTC run-id folder; the result is that file read back.
    """
    spec = catalog_spec(spark, root)
    lines = table(spark, root, CSV_LINES)
    sold = csv_lines.scanned_rows(lines, spec, "sold")
    listed = csv_lines.scanned_rows(lines, spec, "listed").where(F.col(spec.key).isNotNull())
    train = models.training_rows(sold, spec, fill_label=True).persist()  # else each pass parses the text anew
    try:
        model = models.fit(train, spec, "tree")
    finally:
        train.unpersist()
    last = latest_rows(listed, spec.key, ["file_name", "line_no"], list(spec.features))
    path = write_run(submission_shape(models.score(model, last), spec), out_root or fresh_dir(spark, "predict_job"),
                     spec.key, run_id)
    return read_predictions(spark, path)
