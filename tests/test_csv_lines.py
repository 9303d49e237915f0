"""Fields of labelled CSV lines; the lines are made up for the tests."""

from matchmood.sources.text_lines import parse_labelled_csv


def test_long_empty_and_quoted_fields(spark):
    long = "x, " * 40_000
    lines = ["Tweets,Nature", f'"{long}",positive', ",positive", 'a ""b"",negative', '"a ""b"", c",Negative ', "only", "a,,b", ""]
    table = spark.createDataFrame([("f", k + 1, line) for k, line in enumerate(lines)], "file string, line_no int, line string")
    got = {r.line_no: (r.text, r.nature, r.label, r.n_fields) for r in parse_labelled_csv(table).collect()}
    assert got == {2: (long, "positive", 2, 2), 3: ("", "positive", 2, 2), 4: ('a ""b""', "negative", 0, 2),
                   5: ('a "b", c', "Negative ", 0, 2), 6: ("only", None, None, 1), 7: ("a", "", None, 3)}
