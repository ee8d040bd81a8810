"""Test line-level deduplication against hand-computed results."""

from lapstrata.llm.repeated_lines import drop_repeated_lines, find_repeated_lines
from tests.llm.support import CLASHING_COLUMNS, make_documents_df
from tests.support import executed_plan, collect_sorted

BOILERPLATE_LINE = "accept all our cookies"


def test_repeated_line_is_kept_only_in_document_with_max_id(spark):
    docs = make_documents_df(
        spark,
        [
            (1, f"first\n \t{BOILERPLATE_LINE.upper()}\r\n\n{BOILERPLATE_LINE}"),
            (2, BOILERPLATE_LINE),
            (3, f"{BOILERPLATE_LINE}\nown\n{BOILERPLATE_LINE}\n"),
            (None, f"{BOILERPLATE_LINE}\nanonymous"),
            (4, None),
            (5, ""),
        ],
    )
    assert collect_sorted(find_repeated_lines(docs)) == [
        (None, 2, [0], "anonymous"),
        (1, 4, [1, 3], "first\n"),
        (2, 1, [0], ""),
        (3, 4, [], f"{BOILERPLATE_LINE}\nown\n{BOILERPLATE_LINE}\n"),
        (4, 1, [], None),
        (5, 1, [], ""),
    ]


def test_line_keys_count_code_points_and_lowercase_only_ascii(spark):
    short_line = "🙂" * 19
    long_line = "🙂" * 19 + "A"
    texts = [
        f"{short_line}\n{long_line}\nÉ{BOILERPLATE_LINE}",
        f"{short_line}\n{long_line.lower()}\né{BOILERPLATE_LINE}",
    ]
    docs = make_documents_df(spark, enumerate([*texts, texts[1]]))
    assert collect_sorted(find_repeated_lines(docs), "doc_id", "dropped") == [
        (0, [1]),
        (1, [1]),
        (2, []),
    ]


def test_rows_with_same_id_count_as_one_document(spark):
    rows = [
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, f"x\n{BOILERPLATE_LINE}"),
        (2, BOILERPLATE_LINE),
    ]
    assert (
        collect_sorted(find_repeated_lines(make_documents_df(spark, rows)), "dropped")
        == [([],)] * 4
    )
    result = find_repeated_lines(
        make_documents_df(spark, [*rows, (3, BOILERPLATE_LINE)])
    )
    assert collect_sorted(result, "doc_id", "text") == [
        (1, ""),
        (1, ""),
        (1, "x"),
        (2, ""),
        (3, BOILERPLATE_LINE),
    ]


def test_large_document_preserves_columns_and_uses_no_python_udfs(spark):
    docs = make_documents_df(
        spark,
        [
            (1, f"{BOILERPLATE_LINE}\nkept\n" * 200_000),
            (2, BOILERPLATE_LINE),
            (3, BOILERPLATE_LINE),
        ],
    )
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert collect_sorted(cleaned)[0] == (1, "kept\n" * 200_000, *CLASHING_COLUMNS)
    assert not any(
        keyword in executed_plan(cleaned) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input(spark):
    assert collect_sorted(find_repeated_lines(make_documents_df(spark, []))) == []
