"""Uploaded CSV text held as a line table: header checks, strict ingest with quarantine, and
the permissive scan of the source job.

A line table has one row per text line: ``file_name``, ``line_no`` (1-based) and ``line``.
Line 1 of each file is its header.  Files under ``sold/`` carry the labeled layout, files
under ``listed/`` the unlabeled one.

Strict parse (ingest and quarantine): drop one trailing carriage return, split on commas
outside double quotes, strip the quotes; ``NA`` or an empty field is null.  Splitting the
line on ``"`` gives segments that alternate outside / inside quotes, so replacing the commas
of the even segments by a separator and rejoining splits exactly on the unquoted commas (an
unclosed quote quotes the rest of the line).  This is linear in the line length and runs as
built-in expressions.  A line is rejected with the first reason that applies:
``field_count`` (not the expected number of fields), ``missing_id`` (null key) or
``bad_integer`` (an integer field that is not an optional minus sign and ASCII digits within
the type's range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..spec import TableSpec

SOLD_PREFIX = "sold/"
LISTED_PREFIX = "listed/"
BOM = "\ufeff"
# Field separator used while splitting.  Text is first split on quotes, so no segment holds one.
_SEP = '"'
_INT_TEXT = r"\A-?[0-9]+\z"


def kind_of(file_name: Column) -> Column:
    return (F.when(file_name.startswith(SOLD_PREFIX), F.lit("sold"))
            .when(file_name.startswith(LISTED_PREFIX), F.lit("listed")))


def body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(text: Column) -> Column:
    return F.regexp_like(text, F.lit(r"^\s*$"))


def split_fields(text: Column) -> Column:
    """array<string>: fields split on unquoted commas, quotes removed, NA/empty as null."""
    segments = F.split(text, '"', -1)
    marked = F.transform(segments, lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(","), F.lit(_SEP)))
                         .otherwise(s))
    raw = F.split(F.array_join(marked, ""), _SEP, -1)
    return F.transform(raw, lambda f: F.when(f.isin("", "NA"), F.lit(None)).otherwise(f))


def _bad_integer(field: Column, dtype: str) -> Column:
    ok = F.regexp_like(field, F.lit(_INT_TEXT)) & field.try_cast("int" if dtype == "int" else "bigint").isNotNull()
    return field.isNotNull() & ~ok


def _layout(spec: TableSpec, kind: str) -> list[tuple[str, str]]:
    return [(n, t) for n, t in spec.columns if kind == "sold" or n != spec.label]


def parsed_lines(lines: DataFrame, spec: TableSpec, kind: str) -> DataFrame:
    """Data lines of one kind with their fields and reject reason (null when loadable).

    Header lines and blank lines are dropped: they are never loaded nor rejected.
    """
    layout = _layout(spec, kind)
    prefix = SOLD_PREFIX if kind == "sold" else LISTED_PREFIX
    text = body(F.col("line"))
    rows = (lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") > 1))
            .withColumn("_text", text).where(~is_blank(F.col("_text")))
            .withColumn("_f", split_fields(F.col("_text"))))
    f = F.col("_f")
    bad = F.lit(False)
    for i, (_, t) in enumerate(layout):
        if t in ("int", "bigint"):
            bad = bad | _bad_integer(F.get(f, i), t)
    key_pos = [n for n, _ in layout].index(spec.key)
    reason = (F.when(F.size(f) != len(layout), F.lit("field_count"))
              .when(F.get(f, key_pos).isNull(), F.lit("missing_id"))
              .when(bad, F.lit("bad_integer")))
    return rows.withColumn("reason", reason)


def rejected_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The quarantine: (file_name, line_no, reason, line) for every line that cannot load."""
    parts = [parsed_lines(lines, spec, k).where(F.col("reason").isNotNull())
             .select("file_name", "line_no", "reason", "line") for k in ("sold", "listed")]
    return parts[0].unionByName(parts[1])


def ingested_rows(lines: DataFrame, spec: TableSpec, kind: str) -> DataFrame:
    """Loadable lines of one kind as typed rows of the declared layout, plus file and line."""
    layout = _layout(spec, kind)
    ok = parsed_lines(lines, spec, kind).where(F.col("reason").isNull())
    cols = [(F.get(F.col("_f"), i) if t == "string" else F.get(F.col("_f"), i).cast(t)).alias(n)
            for i, (n, t) in enumerate(layout)]
    return ok.select(*cols, "file_name", "line_no")


def scanned_rows(lines: DataFrame, spec: TableSpec, kind: str) -> DataFrame:
    """Permissive scan, as Spark's CSV reader treats a file with a header and ``NA`` nulls.

    Every non-blank data line becomes a row: unreadable values become null, missing trailing
    fields are null and extra fields are ignored.  Parsing uses ``from_csv``, Spark's own CSV
    parser, with the declared schema.
    """
    layout = _layout(spec, kind)
    prefix = SOLD_PREFIX if kind == "sold" else LISTED_PREFIX
    ddl = ", ".join(f"`{n}` {t}" for n, t in layout)
    text = body(F.col("line"))
    rows = (lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") > 1))
            .withColumn("_text", text).where(~is_blank(F.col("_text"))))
    parsed = F.from_csv(F.col("_text"), ddl, {"nullValue": "NA", "mode": "PERMISSIVE"})
    return rows.select(parsed.alias("_r"), "file_name", "line_no").select("_r.*", "file_name", "line_no")


def header_check(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Per file: kind, first 1-based position where header and declared names differ, ok flag.

    The header is line 1 without a leading byte-order mark and one trailing carriage return,
    split on commas; names compare exactly.  A position past the end of the shorter list
    counts as a difference.
    """
    heads = lines.where(F.col("line_no") == 1).select("file_name", "line")
    kind = kind_of(F.col("file_name"))
    text = F.regexp_replace(body(F.col("line")), f"^{BOM}", "")
    names = F.split(text, ",", -1)
    sold_names = F.array(*[F.lit(n) for n, _ in _layout(spec, "sold")])
    listed_names = F.array(*[F.lit(n) for n, _ in _layout(spec, "listed")])
    want = F.when(kind == "listed", listed_names).otherwise(sold_names)
    checked = heads.select("file_name", kind.alias("kind"), names.alias("_h"), want.alias("_w"))
    h, w = F.col("_h"), F.col("_w")
    positions = F.sequence(F.lit(1), F.greatest(F.size(h), F.size(w)))
    differ = F.filter(positions, lambda i: ~F.get(h, i - 1).eqNullSafe(F.get(w, i - 1)))
    first = F.array_min(differ).cast("int")
    return checked.select("file_name", "kind", first.alias("first_mismatch"),
                          first.isNull().alias("header_ok"))
