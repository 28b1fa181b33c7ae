import random
import re

import pyarrow as pa
import pytest

from cartera.llm import queries
from cartera.llm.license_templates import LICENSES, License
from cartera.llm.licenses import LicenseScanner, compute_required_bands, scan_licenses
from tests.llm.corpus import create_corpus_df, apply_random_edits, prose
from tests.support import explain_plan, collect_rows


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner()
    return lambda texts: scanner.scan(pa.array(texts)).to_pylist()


def containment(template, text):
    def shingles(words):
        return set(zip(words, words[1:], words[2:]))

    template_shingles, text_shingles = (
        shingles(re.findall(r"\w+", part.lower())) for part in (template, text)
    )
    return len(template_shingles & text_shingles) / len(template_shingles)


def test_band_count_is_minimal_for_target_miss_probability():
    bands = compute_required_bands(0.2, 1e-4)
    assert (1 - 0.2**2) ** bands <= 1e-4 < (1 - 0.2**2) ** (bands - 1)


@pytest.mark.parametrize("license_", LICENSES, ids=lambda license_: license_.name)
def test_detects_template_at_any_offset_without_matching_similar_licenses(
    scan, license_
):
    rng = random.Random(0)
    for template in license_.templates:
        texts = [
            f"{prose(rng, n)}\n{template} {prose(rng, 3)}" for n in range(0, 140, 3)
        ]
        for text, (match,) in zip(texts, scan(texts)):
            assert (match["license"], match["containment"]) == (license_.name, 1)
            assert text[match["start"] : match["end"]] == template.rstrip(".")


def test_edited_notice_detection_matches_brute_force():
    rng = random.Random(1)
    template = prose(rng, 60)
    scanner = LicenseScanner([License("Own", "proprietary", (template,))])
    texts = [
        f"{prose(rng, rng.randrange(200))} {apply_random_edits(rng, template, num_edits)}"
        for num_edits in list(range(8)) * 40
    ]
    scores = [containment(template, text) for text in texts]
    actual = [
        [m["containment"] for m in matches]
        for matches in scanner.scan(pa.array(texts)).to_pylist()
    ]
    assert actual == [[score] if score >= 0.8 else [] for score in scores]
    assert 100 < sum(map(len, actual)) < 220


def test_matches_do_not_span_document_boundaries(scan):
    assert scan(["all rights", "reserved", "Apache License, Version 1.1"]) == [
        [],
        [],
        [],
    ]


def test_scans_edge_case_rows_independently(spark):
    dual_license_text = f"Under the MIT license. {prose(random.Random(2), 300_000)} ALL RIGHTS\nRESERVED"
    docs = create_corpus_df(
        spark,
        [
            (1, dual_license_text),
            (1, dual_license_text),
            (None, "cc by 4.0"),
            (2, None),
            (3, ""),
        ],
    )
    scanned = scan_licenses(docs)
    assert collect_rows(scanned, "doc_id", "licenses", "strictest", "row") == [
        *[(1, ["LicenseRef-All-Rights-Reserved", "MIT"], "proprietary", "own row")] * 2,
        (None, ["CC-BY-4.0"], "permissive", "own row"),
        (2, [], None, "own row"),
        (3, [], None, "own row"),
    ]
    assert "Exchange" not in explain_plan(scanned)
    assert collect_rows(scan_licenses(create_corpus_df(spark, []))) == []


def test_sample_document_licenses_match_substring_search(spark, sample_folder):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    docs = collect_rows(
        queries.read_corpus_table(spark, sample_folder), "doc_id", "text"
    )
    expected = {
        doc_id: [name for name in phrases if phrases[name] in text]
        for doc_id, text in docs
    }
    notices = queries.license_notices(spark, sample_folder)
    assert dict(collect_rows(notices, "doc_id", "licenses")) == expected
