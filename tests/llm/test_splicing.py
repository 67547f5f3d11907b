from pyspark.sql.functions import col, expr

from rowrelay.llm.splicing import apply_text_edits
from tests.llm.making import table


def collect_edited_texts(spark, *cases: tuple) -> list[str | None]:
    df = spark.createDataFrame(
        [(index, *case) for index, case in enumerate(cases)],
        "number int, text string, edits array<struct<start int, end int, insert string>>",
    )
    edited_df = df.select("number", apply_text_edits(spark, col("text"), col("edits")))
    return [text for _, text in sorted(edited_df.collect())]


def test_applies_unsorted_edits_at_code_point_offsets(spark):
    assert collect_edited_texts(
        spark, ("😀 é 中文!", [(4, 6, "<B>"), (0, 1, "<A>")])
    ) == ["<A> é <B>!"]


def test_merges_overlapping_but_not_adjacent_edits(spark):
    overlapping = [(1, 4, "X"), (2, 3, "Y"), (3, 5, "Z")]
    adjacent = [(1, 3, "X"), (3, 5, "Y")]
    assert collect_edited_texts(
        spark, ("abcdef", overlapping), ("abcdef", adjacent)
    ) == ["aXf", "aXYf"]


def test_handles_null_empty_unedited_and_fully_deleted_texts(spark):
    cases = [
        (None, [(0, 1, "X")]),
        ("", []),
        ("same", None),
        ("same", []),
        ("gone", [(0, 4, "")]),
    ]
    assert collect_edited_texts(spark, *cases) == [None, "", "same", "same", ""]


def test_handles_long_text_with_many_edits(spark):
    num_edits = 200_000
    edits = expr(
        "transform(sequence(0, length(text) - 1, 20), n -> struct(n AS start, n + 19 AS end, '' AS insert))"
    )
    df = table(spark, [(1, ("é" * 19 + "x") * num_edits)])
    assert (
        df.withColumn("text", apply_text_edits(spark, col("text"), edits)).first().text
        == "x" * num_edits
    )
