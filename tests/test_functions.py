"""Column functions on small hand-built rows (all values are made up for the tests)."""

from pyspark.sql import functions as F

from feedmart.functions.dates import date_class, normalize_date
from feedmart.functions.keys import natural_key, parent_key
from feedmart.functions.kinds import kind_list, kinds_of
from feedmart.functions.text import raw_fields, split_fields, strip_space, unquote


def test_split_fields_quotes_empties_and_delimiters(spark):
    rows = [
        ('a,,"x, ""y""",b', ","),          # empty field, quoted field with delimiter and quotes
        (",b", ","),                        # leading empty field
        ("", ","),                          # empty line: one empty field
        ('p|"q|r"|', "|"),                  # pipe with quoted pipe, trailing empty field
        ('1\t"unterminated\tstill', "\t"),  # missing closing quote runs to the end
        ("a~|~b~c~|~", "~|~"),              # multi-character delimiter
        ('"",x', ","),                      # quoted empty field
    ]
    df = spark.createDataFrame(rows, "line string, d string")
    got = [r.f for r in df.select(split_fields("line", "d").alias("f")).collect()]
    assert got == [
        ["a", None, 'x, "y"', "b"],
        [None, "b"],
        [None],
        ["p", "q|r", None],
        ["1", "unterminated\tstill"],
        ["a", "b~c", None],
        [None, "x"],
    ]
    counts = [r.n for r in df.select(F.size(raw_fields("line", "d")).alias("n")).collect()]
    assert counts == [4, 2, 1, 3, 2, 3, 2]


def test_unquoted_lines_split_like_quoted_ones(spark):
    lines = [(d.join(parts), d) for d in (",", "|", "\t", ";", "^", "\\", "x", "~|~", "~~") for parts in (
        ["a", "", "b.c", ""], ["", "", ""], ["~", "|~", "é$"], ["one"], [""])]
    df = spark.createDataFrame(lines, "line string, d string")
    by_regex = F.transform(raw_fields("line", "d"), unquote)
    rows = df.select("line", "d", split_fields("line", "d").alias("f"), by_regex.alias("r")).collect()
    assert [(r.line, r.d, r.f) for r in rows] == [(r.line, r.d, r.r) for r in rows]


def test_strip_space(spark):
    df = spark.createDataFrame([(" a b\t",), ("x",), (None,)], "s string")
    assert [r.t for r in df.select(strip_space("s").alias("t")).collect()] == ["a b", "x", None]


def test_normalize_date_and_class(spark):
    values = ["NOT APPLICABLE", " NOT APPLICABLE  ", "not applicable", "2020-1-5", "2024-02-29",
              "2024-02-30", "22/05/2024", "junk", " 2024-03-01 ", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(normalize_date("s").alias("d"), date_class("s").alias("c")).collect()
    assert [r.d for r in out] == ["1991-04-15", "1991-04-15", None, "2020-01-05", "2024-02-29",
                                  None, None, None, "2024-03-01", None, None]
    assert [r.c for r in out] == ["sentinel", "sentinel", "invalid", "valid", "valid", "invalid",
                                  "invalid", "invalid", "valid", "missing", "missing"]


def test_natural_key_shapes(spark):
    df = spark.createDataFrame([("u", "c", "s"), ("u", "c", None), (None, "c", "s"),
                                (None, "c", None), ("u", None, "s")],
                               "upc_txt string, pg_categ_txt string, pg_super_categ_txt string")
    got = df.select(natural_key().alias("k"), parent_key().alias("p")).collect()
    assert [r.k for r in got] == ["u;c;s", "u;c;NOT APPLICABLE", "c;s", "c", None]
    assert [r.p for r in got] == ["c;s", "c", "c;s", "c", None]


def test_kind_aliases_are_case_sensitive_substrings(spark):
    names = ["PROD_HIER", "Product", "product_dim", "MKT_GEO", "MARKET", "time_period", "Period",
             "FACT_SALES", "Sales", "prod_fact"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(kind_list(kinds_of("n")).alias("k")).collect()]
    assert got == ["prod", "", "prod", "mkt", "", "time", "", "fact", "", "prod,fact"]
