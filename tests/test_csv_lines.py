"""Parsing uploaded CSV text: tokenizer, reject reasons, header checks, accounting law."""

import pyspark.sql.functions as F
import pytest

from pricewise.housing import housing_spec
from pricewise.plans import ingest
from pricewise.sources import csv_lines
from pricewise.spec import TableSpec

SMALL = TableSpec(columns=(("Id", "bigint"), ("a", "string"), ("b", "int"), ("SalePrice", "int")),
                  key="Id", label="SalePrice", features=("b",))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _fields(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(csv_lines.split_fields(csv_lines.body(F.col("t")))).first()[0]


@pytest.mark.parametrize("text,expected", [
    ("1,x,2", ["1", "x", "2"]),
    ("1,NA,", ["1", None, None]),
    ('1,"a,b",2', ["1", "a,b", "2"]),
    ('1,"a""b",2', ["1", "ab", "2"]),
    ("1,x,2\r", ["1", "x", "2"]),
    ("1,x,2\r\r", ["1", "x", "2\r"]),
    (",x,", [None, "x", None]),
    ('1,"open,quote', ["1", "open,quote"]),
    ('ab"c,d"e,f', ['abc,de', "f"]),
    ('"NA",x', [None, "x"]),
    ("1,a\x1fb,2", ["1", "a\x1fb", "2"]),
])
def test_split_fields(spark, text, expected):
    assert _fields(spark, text) == expected


def test_reject_reasons_in_order(spark):
    # Made-up upload: one header and data lines that each break one rule (or none).
    rows = [
        ("sold/f.csv", 1, "Id,a,b,SalePrice"),
        ("sold/f.csv", 2, "1,x,2,100"),
        ("sold/f.csv", 3, "2,x,2"),
        ("sold/f.csv", 4, "NA,x,2,100"),
        ("sold/f.csv", 5, "4,x,12.5,100"),
        ("sold/f.csv", 6, "5,x,２,100"),
        ("sold/f.csv", 7, "6,x,99999999999,100"),
        ("sold/f.csv", 8, ""),
        ("sold/f.csv", 9, "8,x,-3,100\r"),
        ("sold/f.csv", 10, "abc,x,2,100"),
        ("sold/f.csv", 11, '9,"x,y",007,100'),
        ("sold/f.csv", 12, "10,x,2,100\r\r"),
        ("listed/g.csv", 1, "Id,a,b"),
        ("listed/g.csv", 2, "10,x,3"),
        ("listed/g.csv", 3, "11,x,3,100"),
    ]
    lines = _lines(spark, rows)
    got = {(r.file_name, r.line_no): r.reason for r in csv_lines.rejected_lines(lines, SMALL).collect()}
    assert got == {
        ("sold/f.csv", 3): "field_count",
        ("sold/f.csv", 4): "missing_id",
        ("sold/f.csv", 5): "bad_integer",
        ("sold/f.csv", 6): "bad_integer",
        ("sold/f.csv", 7): "bad_integer",
        ("sold/f.csv", 10): "bad_integer",
        ("sold/f.csv", 12): "bad_integer",
        ("listed/g.csv", 3): "field_count",
    }
    sold = csv_lines.ingested_rows(lines, SMALL, "sold").orderBy("line_no").collect()
    assert [(r.Id, r.a, r.b, r.SalePrice) for r in sold] == [(1, "x", 2, 100), (8, "x", -3, 100), (9, "x,y", 7, 100)]
    listed = csv_lines.ingested_rows(lines, SMALL, "listed").collect()
    assert [(r.Id, r.a, r.b) for r in listed] == [(10, "x", 3)]


def test_every_data_line_accounted_once(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/home_csv_lines.parquet")
    text = csv_lines.body(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & ~csv_lines.is_blank(text)).count()
    sold = ingest.ingest_sale_csv(spark, sf01).count()
    listed = ingest.ingest_listing_csv(spark, sf01).count()
    rejected = ingest.reject_malformed_lines(spark, sf01)
    assert sold + listed + rejected.count() == data
    assert rejected.select("file_name", "line_no").distinct().count() == rejected.count()


def test_header_check(spark):
    spec = housing_spec()
    names = spec.names
    listed = [n for n in names if n != "SalePrice"]
    rows = [
        ("sold/ok.csv", 1, ",".join(names)),
        ("sold/bom.csv", 1, "\ufeff" + ",".join(names) + "\r"),
        ("sold/lower.csv", 1, ",".join(names[:3] + [names[3].lower()] + names[4:])),
        ("sold/short.csv", 1, ",".join(names[:-1])),
        ("listed/ok.csv", 1, ",".join(listed)),
        ("listed/long.csv", 1, ",".join(names)),
    ]
    got = {r.file_name: (r.kind, r.first_mismatch, r.header_ok)
           for r in csv_lines.header_check(_lines(spark, rows), spec).collect()}
    assert got == {
        "sold/ok.csv": ("sold", None, True),
        "sold/bom.csv": ("sold", None, True),
        "sold/lower.csv": ("sold", 4, False),
        "sold/short.csv": ("sold", 81, False),
        "listed/ok.csv": ("listed", None, True),
        "listed/long.csv": ("listed", 81, False),
    }


def test_permissive_scan_matches_spark_csv_reader(spark, scratch):
    # Made-up upload with the cases the reader tolerates: NA, empty, short and long lines.
    text = "Id,a,b,SalePrice\n1,NA,2,5\n2,,,\n3,q,abc,7\n4,r\n5,s,6,7,8\n"
    path = f"{scratch}/f.csv"
    with open(path, "w") as fh:
        fh.write(text)
    from pricewise.sources.csv_files import read_labeled
    from_file = sorted(tuple(r) for r in read_labeled(spark, path, SMALL).collect())
    lines = _lines(spark, [("sold/f.csv", i + 1, t) for i, t in enumerate(text.splitlines())])
    from_lines = sorted(tuple(r)[:4] for r in csv_lines.scanned_rows(lines, SMALL, "sold").collect())
    assert from_file == from_lines == [(1, None, 2, 5), (2, None, None, None), (3, "q", None, 7),
                                       (4, "r", None, None), (5, "s", 6, 7)]


def test_strict_scan_checks_header_and_missing_file(spark, scratch):
    from pricewise.sources.csv_files import read_labeled
    path = f"{scratch}/renamed.csv"
    with open(path, "w") as fh:
        fh.write("x,y,z,w\n1,a,2,3\n")
    assert [tuple(r) for r in read_labeled(spark, path, SMALL).collect()] == [(1, "a", 2, 3)]
    with pytest.raises(Exception):
        read_labeled(spark, path, SMALL, strict=True).collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_labeled(spark, f"{scratch}/absent.csv", SMALL)


def _reference_split(line):
    """The parse rule, character by character: a quote toggles quoting, unquoted commas split."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [None if f in ("", "NA") else f for f in fields]


def test_split_matches_character_rule_on_random_lines(spark):
    import random
    rng = random.Random(17)
    alphabet = ['a', 'b', ',', ',', '"', '"', 'N', 'A', ' ', '\r', 'é', '1']
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(600)]
    lines += ['"', ',', '""', '","', 'NA,NA', '"NA"', 'a\r\r']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = dict(df.select("i", csv_lines.split_fields(csv_lines.body(F.col("t")))).collect())
    for i, t in enumerate(lines):
        assert got[i] == _reference_split(t), repr(t)
