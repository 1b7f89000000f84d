"""Tests for detecting benchmark contamination in documents. The questions are synthetic."""

from starmart.llm import queries
from starmart.llm import sql as expected
from starmart.llm.decontamination import (
    TemplateRules,
    contamination_report,
    drop_contaminated,
    find_leaked_passages,
    tokenize,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    sample_dir,
    collect_tuples,
)

QUESTION_TEMPLATE = "{} walks {} {} a lap and {} walks {} {} a lap. How much further does {} walk than {}?"
ORIGINAL = QUESTION_TEMPLATE.format("Tom", 5, "miles", "Ann", 2, "miles", "Tom", "Ann")
REPARAMETERISED = QUESTION_TEMPLATE.format(
    "Émile", 7.5, "km", "Sue", "1,200", "km", "Émile", "Sue"
)
INCONSISTENT = QUESTION_TEMPLATE.format("Bob", 7, "km", "Sue", 3, "hours", "Kim", "Joe")

BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, generate_text("item", 40)),
    (3, "name the three primary colours"),
    (4, "an id"),
    (5, " ".join(map(str, range(20)))),
    (6, None),
    (None, generate_text("nameless", 15)),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(create_df(spark, "item_id long, text string", items))


def test_numbers_names_and_units_become_typed_placeholders(spark):
    text_df = create_df(
        spark, "text string", [("How far is Oslo? 1,200.5 KM, or $3 漢字",)]
    )
    [(template,)] = collect_tuples(
        text_df.select(TemplateRules().template(tokenize("text")))
    )
    assert (
        " ".join(template)
        == "how far is <name> <number> <unit> or <unit> <number> 漢 字"
    )


def test_flags_only_copies_and_consistent_variants(spark):
    item_tokens = generate_text("item", 40).split()
    texts = {
        1: f"one two {ORIGINAL} three",
        2: REPARAMETERISED,
        3: ORIGINAL.lower().replace(" ", "\n"),
        4: ORIGINAL.upper(),
        5: " ".join(item_tokens[10:23]),
        6: "Quiz: name the three primary colours!",
        7: f"{LONG_TEXT} {ORIGINAL}",
        8: " ".join(map(str, range(20))),
        20: INCONSISTENT,
        21: " ".join(item_tokens[10:22]),
        22: " ".join(map(str, range(50, 70))),
        23: ORIGINAL.replace("walks", "runs").replace("further", "faster"),
    }
    docs_df = create_documents_df(
        spark, [*texts.items(), (1, texts[1]), *EDGE_CASE_DOCUMENTS]
    )
    leaks_df = find_leaked_passages(docs_df, create_benchmark_df(spark))
    assert_rows_equal(
        leaks_df.select(
            "doc_id", "item_id", "first_token", "matched_tokens", "changed_slots"
        ),
        [
            (1, 1, 2, 21, 0),
            (2, 1, 0, 21, 8),
            (3, 1, 0, 21, 0),
            (4, 1, 0, 21, 0),
            (5, 2, 0, 13, 0),
            (6, 3, 1, 5, 0),
            (7, 1, 200_000, 21, 0),
            (8, 5, 0, 20, 0),
        ],
    )


def test_copy_detection_is_case_insensitive(spark):
    passage_tokens = generate_text("item", 40).split()[10:23]
    texts = {
        1: "Name the three primary colours.",
        2: "Name The Three Primary Colours",
        3: " ".join(passage_tokens).capitalize(),
        4: " ".join(
            word.title() if i % 4 == 0 else word
            for i, word in enumerate(passage_tokens)
        ),
        5: ORIGINAL.title(),
        20: generate_text("another", 40).title(),
    }
    report_df = contamination_report(
        create_documents_df(spark, texts.items()), create_benchmark_df(spark)
    )
    assert sorted(
        collect_tuples(report_df.select("doc_id", "item_ids", "reparameterised"))
    ) == [
        (1, [3], False),
        (2, [3], False),
        (3, [2], False),
        (4, [2], False),
        (5, [1], False),
    ]


def test_treats_spelled_out_numbers_as_slots(spark):
    question = QUESTION_TEMPLATE.format(
        "Bob", "twelve", "km", "Sue", "nine", "km", "Bob", "Sue"
    )
    leaks_df = find_leaked_passages(
        create_documents_df(spark, [(1, question)]), create_benchmark_df(spark)
    )
    assert_rows_equal(
        leaks_df.select("item_id", "matched_tokens", "changed_slots"), [(1, 21, 8)]
    )


def test_drops_only_contaminated_rows_with_broadcast_disabled(
    as_if_large, spark, monkeypatch
):
    monkeypatch.setattr("starmart.llm.tables.MAX_BROADCAST_ROWS", -1)
    contaminated_rows = [(None, REPARAMETERISED), (905, generate_text("nameless", 15))]
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS + contaminated_rows * 2)
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS)


def test_empty_inputs_produce_empty_report(spark):
    assert contamination_report(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert contamination_report(
        create_documents_df(spark, [(1, ORIGINAL)]), create_benchmark_df(spark, [])
    ).isEmpty()


def test_sample_contamination_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    report_df = queries.contaminated_documents(spark, data_dir)
    pairs_df = report_df.selectExpr("doc_id", "explode(item_ids) AS item_id")
    assert_matches_sql(pairs_df, expected.VERBATIM_LEAKS, data_dir)
