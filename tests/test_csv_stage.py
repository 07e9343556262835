"""Delimited stage files with several null tokens and bad values."""

import datetime as dt

from bankmart.sources.csv_stage import CsvFormat, read_csv_stage


def test_tokens_formats_and_bad_values(spark, tmp_path):
    # Made-up rows; the third has values that do not convert.
    text = ("id|name|score|born|seen\n"
            "1|Ann|700|02/01/1990|2024-03-01 10:20:30\n"
            "2|N/A||-|\n"
            "3|'Bo|b'|x|31/02/1990|yesterday\n")
    (tmp_path / "part.csv").write_text(text)
    (tmp_path / "skip.txt").write_text("not read\n")
    fmt = CsvFormat(sep="|", quote="'", null_tokens=("", "N/A", "-"), date_format="dd/MM/yyyy",
                    timestamp_format="yyyy-MM-dd HH:mm:ss")
    rows = read_csv_stage(spark, str(tmp_path), "id bigint, name string, score bigint, born date, seen timestamp_ntz",
                          fmt).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Ann", 700, dt.date(1990, 1, 2), dt.datetime(2024, 3, 1, 10, 20, 30), []),
        (2, None, None, None, None, []),
        (3, "Bo|b", None, None, None, ["score", "born", "seen"]),
    ]
