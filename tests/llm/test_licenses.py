"""Tests for license scanning: candidate retrieval, verification and disambiguation."""

from __future__ import annotations

import random
import textwrap
from itertools import product

import pytest

from tasteloom.llm import licenses
from tasteloom.llm.license_templates import TEMPLATES
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    random_words,
    to_ragged_bytes,
)
from tests.support import assert_rows

LICENSE_TEXTS = [(name, text) for name, texts in TEMPLATES.items() for text in texts]


def scan(texts, templates=TEMPLATES):
    index = licenses.TemplateIndex.build(templates, 0.8, licenses.COLLISION_PROBABILITY)
    return index.scan(to_ragged_bytes(texts))["matches"]


@pytest.mark.parametrize("similarity", [0.1, 0.2, 0.7])
def test_lsh_band_count_is_minimal_for_collision_probability(similarity):
    n_bands = licenses.min_lsh_bands(similarity, 0.9999)
    assert (1 - similarity**2) ** n_bands <= 1e-4 < (1 - similarity**2) ** (n_bands - 1)


@pytest.mark.parametrize("n_before", range(9))
def test_each_template_matches_its_license_at_any_offset(n_before):
    prefix = "größer " * 2 * (n_before > 0) + "x " * n_before
    matches = scan([f"{prefix}{text} y z" for _, text in LICENSE_TEXTS])
    start = len(prefix)
    assert matches == [
        [(name, start, start + len(text.rstrip(".")), 1.0)]
        for name, text in LICENSE_TEXTS
    ]


def test_lsh_retrieval_matches_brute_force(monkeypatch):
    rng = random.Random(0)
    texts = [
        " ".join(
            random_words(rng, rng.randrange(30))
            + apply_random_edits(rng, text.split(), rng.randrange(3))
        )
        for _, text in LICENSE_TEXTS * 20
    ]
    lsh_matches = scan(texts)
    all_pairs = list(product(range(len(texts)), range(len(LICENSE_TEXTS))))
    monkeypatch.setattr(licenses.TemplateIndex, "_retrieve", lambda *_: all_pairs)
    assert lsh_matches == scan(texts)
    assert (
        sum(0.8 <= match[-1] < 1 for matches in lsh_matches for match in matches) > 100
    )


def test_scattered_notice_words_do_not_match():
    words = TEMPLATES["MPL-2.0"][0].split()
    scattered = " x x x x ".join(f"{a} {b}" for a, b in zip(words, words[1:]))
    assert scan([scattered, "All rights are reserved", "under the license"]) == [
        [],
        [],
        [],
    ]


def test_rejects_single_word_templates():
    with pytest.raises(ValueError, match="two words or more"):
        scan([], {"Short": ["Free"]})


def test_detects_notices_regardless_of_position_and_formatting(spark):
    comment = textwrap.indent(textwrap.fill(TEMPLATES["GPL-2.0"][1].upper(), 30), " * ")
    long_text = (
        "word " * 500_000 + "All rights reserved. Released under the MIT License."
    )
    result_df = licenses.scan_licenses(
        make_documents_df(spark, [(1, comment), (2, long_text), *EDGE_CASE_ROWS])
    )
    expected = [(1, ["GPL-2.0"]), (2, ["LicenseRef-All-Rights-Reserved", "MIT"])]
    assert_rows(
        result_df.drop("matches"),
        expected + [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_distinguishes_similar_license_variants():
    cc_prefix = "This work is licensed under a Creative Commons Attribution"
    notices = {
        "CC-BY-ND-4.0": f"{cc_prefix}-NoDerivatives 4.0 International License.",
        "CC-BY-NC-SA-4.0": f"{cc_prefix}-NonCommercial-ShareAlike 4.0 International License.",
        "CC-BY-NC-ND-3.0": f"{cc_prefix}-NonCommercial-NoDerivs 3.0 Unported License.",
        "LGPL-2.1": "The code is licensed under the GNU Lesser General Public License, version 2.1",
    }
    detected_licenses = [
        [match[0] for match in matches] for matches in scan(notices.values())
    ]
    assert detected_licenses == [[name] for name in notices]
