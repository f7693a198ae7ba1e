"""Test license scanning on injected notices, and winnowing and alignment against brute force."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabulark.llm.jobs import license_notices, read_documents
from tabulark.llm.license_templates import TEMPLATES, Template
from tabulark.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, to_tuples

short_lists = st.lists(st.integers(0, 3), max_size=14)


def render_template(template: Template) -> str:
    return re.sub("[{}]", "", template.text).strip().rstrip(".")


@given(short_lists, st.integers(1, 5))
def test_winnowing_selects_minima_of_each_window(hashes, window_size):
    windows = [range(i, i + window_size) for i in range(len(hashes) - window_size + 1)]
    expected = {
        i for w in windows for i in w if hashes[i] == min(hashes[w.start : w.stop])
    }
    assert winnow(np.array(hashes), window_size).tolist() == sorted(expected)


@given(short_lists, short_lists)
def test_wide_band_alignment_matches_full_smith_waterman(left, right):
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            diagonal = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    score, pairs = align(left, right, range(-15, 15))
    assert score == scores.max() and all(left[i] == right[j] for i, j in pairs)


def test_detects_each_template_with_correct_license_and_span(spark):
    rows, expected = [], []
    for doc_id, template in enumerate(TEMPLATES):
        prefix = f"İ😀 “{generate_text(doc_id, doc_id)}”\n"
        notice = render_template(template).upper()
        rows.append((doc_id, f"{prefix}{notice}. {generate_text(-doc_id, 30)}"))
        expected.append(
            (doc_id, template.license, 1.0, len(prefix), len(prefix + notice))
        )
    actual = scan_licenses(documents(spark, rows))
    assert_rows_equal(
        actual.select("doc_id", "license", "coverage", "start", "end"), expected
    )


def test_edited_notices_near_misses_and_edge_cases(spark):
    words = render_template(TEMPLATES[0]).split()
    edited = " ".join([*words[:20], "by", "the", "owner", *words[20:40], *words[46:]])
    deleted_count, total_count = (
        len(re.findall(r"\w+", " ".join(part))) for part in (words[40:46], words)
    )
    rows = [
        *enumerate(BLANK_TEXTS),
        (3, edited),
        (4, " ".join(words[:30])),
        (5, "Released under the Foo License. All rights are not reserved for you"),
        (6, generate_text(1, 50_000) + " All rights reserved. All rights reserved"),
        *[(None, "released under the MIT license")] * 2,
    ]
    actual = scan_licenses(documents(spark, rows)).select(
        "doc_id", "license", "coverage"
    )
    repeated_matches = [(6, "all-rights-reserved", 1.0), (None, "MIT", 1.0)]
    expected = [
        (3, "MIT", 1 - deleted_count / total_count),
        *repeated_matches,
        *repeated_matches,
    ]
    assert_rows_equal(actual, expected)
    assert scan_licenses(documents(spark, [])).count() == 0
    assert scan_licenses(documents(spark, rows), templates=[]).count() == 0


def test_rejects_short_template():
    with pytest.raises(ValueError, match="at least"):
        TemplateIndex([Template("short", "two words")])


def test_job_finds_documents_with_license_mentions(spark, medium_dir):
    texts = dict(to_tuples(read_documents(spark, medium_dir).select("doc_id", "text")))
    mention_pattern = re.compile(
        "(licensed|released) under|all rights reserved", re.IGNORECASE
    )
    actual = to_tuples(
        license_notices(spark, medium_dir).select("doc_id", "start", "end")
    )
    assert {row[0] for row in actual} >= {
        i for i, text in texts.items() if mention_pattern.search(text)
    }
    assert all(
        re.search("(?i)under|rights", texts[i][start:end]) for i, start, end in actual
    )
