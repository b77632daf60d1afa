from datetime import datetime

from pyspark.sql.functions import col, collate, collect_list

from orderloom.functions.text import fold, full_name, format_key
from orderloom.functions.times import parse_time
from orderloom.model import TABLES


def evaluate(spark, column_func, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(column_func(col("text"))).collect()]


def test_parse_time_accepts_date_and_timestamp_formats(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    assert evaluate(spark, parse_time, expected) == list(expected.values())


def test_parse_time_returns_null_for_malformed_input(spark):
    # Synthetic malformed values.
    texts = [
        None,
        "",
        "2025",
        "2025-02-29",
        "0000-01-01",
        "2025-1-05",
        "2025-01-05 ",
        "2025-01-05\n",
        "２０２５-01-05",
    ]
    texts += [
        "2025-01-05T10:00:00",
        "2025-01-05 24:00:00",
        "2025-01-05 23:59:60",
        "2025-01-05 10:00:00.5",
        "today",
    ]
    assert evaluate(spark, parse_time, texts) == [None] * len(texts)


def test_fold_normalizes_only_case_and_accents(spark):
    expected = {
        "Café": "cafe",
        "CAFE\N{COMBINING ACUTE ACCENT}": "cafe",
        "İŞ": "is",
        "Ὀδός": "οδοσ",
        "Việt": "viet",
    }
    expected |= {" a-B ": " a-b ", None: None}
    assert evaluate(spark, fold, expected) == list(expected.values())


def test_fold_matches_unicode_ci_ai_collation(spark):
    words = [
        "straße",
        "STRASSE",
        "Søren",
        "Soren",
        "Łukasz",
        "Lukasz",
        "कुल",
        "कल",
        "Ærø",
        "aero",
        "й",
        "и",
        "и\u0306",
    ]
    words += [
        "O’Neil",
        "o'neil",
        "ﬁn",
        "fin",
        "ａｂ",
        "ab",
        "a b",
        "a\xa0b",
        "a-b",
        "שָׁלוֹם",
        "שלום",
        "ıs",
        "is",
    ]
    letters = [
        chr(code_point)
        for block in (range(0x41, 0x530), range(0x1E00, 0x1EFA))
        for code_point in block
    ]
    texts_df = spark.createDataFrame(
        zip({*words, *filter(str.isupper, letters), *filter(str.islower, letters)}),
        ["text"],
    )

    def group_texts_by(key):
        return sorted(
            sorted(group)
            for _, group in texts_df.groupBy(key).agg(collect_list("text")).collect()
        )

    assert group_texts_by(fold(col("text"))) == group_texts_by(
        collate("text", "UNICODE_CI_AI")
    )


def test_null_propagates_in_full_name_but_not_format_key(spark):
    person_df = spark.createDataFrame(
        [("Ada", None)], "first_name string, last_name string"
    )
    assert tuple(
        person_df.select(full_name(), format_key(person_df.columns)).first()
    ) == (None, "Ada/null")


def test_model_is_topologically_sorted_with_consistent_keys():
    names = list(TABLES)
    for position, table in enumerate(TABLES.values()):
        assert all(set(key.columns) <= set(table.columns) for key in table.keys)
        for field in table.foreign_keys:
            parent = TABLES[field.parent]
            assert names.index(parent.name) < position
            assert [
                parent.schema[column].dataType for column in parent.primary_key
            ] == [field.dtype]
    assert len(TABLES) == 19
    assert sum(len(table.foreign_keys) for table in TABLES.values()) == 26
    assert sum(len(table.unique) for table in TABLES.values()) == 10
