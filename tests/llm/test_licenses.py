"""Tests for licence detection. The copyright holders are fictional."""

import textwrap

from starmart.llm import queries
from starmart.llm import sql as expected
from starmart.llm.known_licenses import LICENSE_TEXTS
from starmart.llm.licenses import read_catalogue, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    is_jvm_only_plan,
)
from tests.support import assert_matches_sql, create_df, sample_dir, collect_tuples

MIT = LICENSE_TEXTS["MIT"][0]
BSD = LICENSE_TEXTS["BSD-3-Clause"][0]


def test_ignores_formatting_and_spelling_variants_but_not_wording_changes(spark):
    british_mit = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    commented_mit = textwrap.indent(textwrap.fill(british_mit.upper(), 31), " * ")
    bulleted_bsd = BSD.replace("\n1. ", "\n* ").replace(
        "copyright holder or", "copyright\nowner or"
    )
    texts = {
        1: f"/* The MIT License (MIT)\r\n * Copyright © 2020 A. Nobody\r\n{commented_mit} */",
        2: f"Copyright (c) 1999, Example Ltd.\nAll rights reserved.\n\n{bulleted_bsd}",
        3: MIT.replace("without restriction", "with restriction"),
        4: f"{LONG_TEXT}\n# spdx-license-identifier: gpl-3.0\nReleased under the MIT licence",
        5: f"Intro\n\n{LICENSE_TEXTS['MPL-2.0'][0]}\n\nMore",
        6: "It is not released under the MIT License.",
    }
    scanned_df = scan_licenses(create_documents_df(spark, texts.items()))
    assert is_jvm_only_plan(scanned_df)
    assert sorted(collect_tuples(scanned_df.drop("digest"))) == [
        (1, "MIT", ["MIT"]),
        (2, "BSD-3-Clause", ["BSD-3-Clause"]),
        (3, None, []),
        (4, None, ["GPL-3.0", "MIT"]),
        (5, None, ["MPL-2.0"]),
        (6, None, []),
    ]


def test_handles_edge_case_documents_and_catalogue_entries(spark):
    entries = [
        ("B", "A repeated row."),
        ("A", "a REPEATED row"),
        ("C", None),
        (None, "é"),
    ]
    catalogue_df = create_df(spark, "license string, text string", entries)
    scanned_rows = collect_tuples(
        scan_licenses(create_documents_df(spark, EDGE_CASE_DOCUMENTS), catalogue_df)
    )
    results = {doc_id: fields for doc_id, *fields in scanned_rows}
    assert (
        len(scanned_rows) == len(set(EDGE_CASE_DOCUMENTS))
        and results[901] == results[902] == results[903]
    )
    assert results.pop(905)[1:] == ["A", ["A"]]
    assert all(fields[1:] == [None, []] for fields in results.values())


def test_license_directory_extends_catalogue(spark, tmp_path):
    # Two synthetic licences.
    long_license = generate_text("terms", 5_000)
    short_license = generate_text("grant", 20)
    (tmp_path / "Long-1.0.txt").write_text(textwrap.fill(long_license, 72))
    (tmp_path / "Short 2.0+").write_text(short_license)
    texts = {
        1: f"Copyright 2020 A. Nobody\n{textwrap.fill(long_license.upper(), 40)}",
        2: short_license,
        3: MIT,
    }
    scanned_df = scan_licenses(
        create_documents_df(spark, texts.items()), read_catalogue(spark, str(tmp_path))
    )
    license_by_doc_id = dict(collect_tuples(scanned_df.select("doc_id", "license")))
    assert license_by_doc_id == {1: "Long-1.0", 2: "Short 2.0+", 3: "MIT"}


def test_matches_license_with_cross_references_at_any_line_width(spark):
    # A synthetic licence where wrapping can make a cross-reference look like a list marker.
    license_text = (
        "Use is free under section 3. See the notice of each file, and clause 12) below."
        " The treaty on copyright applies to all of them, as version 2. does."
    )
    catalogue_df = create_df(
        spark, "license string, text string", [("Made-Up", license_text)]
    )
    wrapped_rows = [
        (width, textwrap.fill(license_text, width)) for width in range(12, 120)
    ]
    scanned_df = scan_licenses(create_documents_df(spark, wrapped_rows), catalogue_df)
    assert collect_tuples(scanned_df.filter("license IS NULL").select("doc_id")) == []


def test_handles_empty_inputs(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    empty_catalogue_df = create_df(spark, "license string, text string", [])
    assert (
        scan_licenses(create_documents_df(spark, [(1, MIT)]), empty_catalogue_df)
        .first()
        .licenses
        == []
    )


def test_sample_notices_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    scanned_df = queries.document_licenses(spark, data_dir)
    pairs_df = scanned_df.selectExpr("doc_id", "explode(licenses) AS license")
    assert_matches_sql(pairs_df, expected.LICENSE_NOTICE_LINES, data_dir)
