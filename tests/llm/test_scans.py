"""Test the secret and license scans against Python regular expressions applied to every text."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import Phase, find, given, settings
from hypothesis import strategies as st

from kinfold.llm import license_rules, reports, secrets
from kinfold.llm.license_rules import LicenseRule
from kinfold.llm.licenses import find_licenses
from kinfold.llm.secrets import find_secrets, redact_secrets
from kinfold.llm.trigrams import MATCH_ALL, build_inverted_index, regex_to_query
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, make_documents

# All credentials in this file are fake.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
SECRET_FRAGMENTS = [
    HEX,
    HEX[:23],
    ACCESS,
    ACCESS[:19],
    "Token",
    "API_key",
    "apikey",
    "passwd",
    "abcdef",
    *"=: '\"\n🙂é",
]
LICENSE_FRAGMENTS = [
    "under the",
    "MIT",
    "License",
    "Apache",
    "version 2",
    "CC-BY",
    "nc",
    "sa",
    "é",
    "🙂",
    "_",
    "mİt",
]


def generate_texts(fragments, separators, count=1500):
    rng = np.random.default_rng(0)
    samples = (
        [fragments[i] for i in rng.integers(len(fragments), size=30)]
        for _ in range(count)
    )
    return dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    separators[n % len(separators)].join(parts)
                    for n, parts in enumerate(samples)
                ),
            ]
        )
    )


def find_matching_example(pattern):
    matches = st.from_regex(
        pattern, fullmatch=True, alphabet="abcdefghijklmnopqrstuvwxyz0123456789éú "
    )
    return find(
        matches,
        bool,
        settings=settings(phases=[Phase.generate], derandomize=True, database=None),
    )


def matches_query(query, text):
    part_matches = (
        part in text.lower() if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(part_matches) if query.needs_all else any(part_matches)


@pytest.mark.parametrize(
    "pattern",
    [
        secrets.RULES[0].pattern,
        "ab+c",
        "(abc|de)fg?",
        "x[ab]{2,}yz[cd]",
        "(?:ab){2}c*d",
        "[^a]bcd|.",
    ],
)
@given(data=st.data())
@settings(deadline=None, derandomize=True, max_examples=40)
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        regex_to_query(pattern), data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    )


def test_trigram_queries_are_selective():
    assert [
        rule.kind for rule in secrets.RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert regex_to_query("api_?key").trigrams() == {
        "api",
        "pik",
        "ike",
        "pi_",
        "i_k",
        "_ke",
        "key",
    }
    assert not matches_query(regex_to_query("api_?key"), "api key pike"[:-1])


def test_inverted_index_with_and_without_trigram_filter(spark):
    docs = make_documents(spark, {1: "aBab\nb", 2: "ab", 3: "🙂ABA"})
    assert set(build_inverted_index(docs, "doc_id", {"aba", "xyz"}).collect()) == {
        ("aba", 1),
        ("aba", 3),
    }
    assert {row.trigram for row in build_inverted_index(docs, "doc_id").collect()} == {
        "aba",
        "bab",
        "ab\n",
        "b\nb",
        "🙂ab",
    }


def test_secrets_are_found_and_masked(spark, limits):
    texts = generate_texts(SECRET_FRAGMENTS, [""]) | {
        -1: f"﻿🙂 token={HEX} " * 3000,
        -2: "token=token: abcdefgh",
    }
    actual = collect_by_id(
        redact_secrets(make_documents(spark, texts), mask="█"), "secrets", "text"
    )
    for doc_id, text in texts.items():
        expected = brute_force.find_base_secrets(text)
        masked_positions = {
            position for *_, end, start in expected for position in range(start, end)
        }
        assert list(map(tuple, actual[doc_id][0])) == expected
        if text is None:
            assert actual[doc_id][1] is None
        else:
            masked = "".join(
                "█" if position in masked_positions else character
                for position, character in enumerate(text)
            )
            assert re.sub("█+", "█", actual[doc_id][1]) == re.sub("█+", "█", masked)


def test_each_additional_rule_detects_its_secret_kind(spark):
    # Fake credentials in each service's format.
    examples = {
        "aws_session": "ASIA" + "X" * 16,
        "azure_storage": "AccountKey=" + "X" * 86 + "==",
        "bearer": "Bearer " + "X1" * 12,
        "github": "ghp_" + "X" * 36,
        "gitlab": "glpat-" + "X" * 20,
        "google": "AIza" + "X" * 35,
        "hugging_face": "hf_" + "X" * 34,
        "jwt": ".".join(["eyJ" + "X" * 10] * 3),
        "npm": "npm_" + "X" * 36,
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\n" + "X" * 64 + "\n-----END",
        "pypi": "pypi-AgE" + "X" * 50,
        "sendgrid": "SG." + "X" * 22 + "." + "X" * 43,
        "slack": "xoxb-1" + "X" * 12,
        "stripe": "sk_live_" + "X" * 24,
        "url_password": "postgres://user:" + "X" * 8 + "@example.org",
    }
    assert list(examples) == [rule.kind for rule in secrets.RULES[3:]]
    docs = make_documents(
        spark, enumerate(f"see {text} here" for text in examples.values())
    )
    actual = collect_by_id(find_secrets(docs), "secrets.kind")
    assert actual == {doc_id: [kind] for doc_id, kind in enumerate(examples)}


def test_secret_spans_on_sample(spark, sample, sample_texts):
    for row in reports.secret_spans(spark, sample.folder).collect():
        expected = brute_force.find_base_secrets(sample_texts[row.doc_id])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in expected
        )
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        assert tuple(row[1:]) == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_license_phrases(spark, sample_texts, tmp_path):
    texts = generate_texts(LICENSE_FRAGMENTS, [" ", ", ", "\n", ""]) | {
        -1: "cc by nc " * 3000
    }
    texts |= {doc_id + 10**6: text for doc_id, text in sample_texts.items()}
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = reports.license_labels(spark, tmp_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, matches = brute_force.find_base_licenses(texts[row.doc_id])
        starts = [start for start, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert tuple(row[1:6]) == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


def test_every_license_rule_passes_its_keyword_prefilter(spark):
    rules = license_rules.RULES
    assert len(rules) >= 200
    examples = [
        (rule_id, find_matching_example(rule.pattern))
        for rule_id, rule in enumerate(rules)
    ]
    actual = collect_by_id(
        find_licenses(make_documents(spark, examples)), "detections.rule"
    )
    assert [
        rules[rule_id]
        for rule_id, detected in actual.items()
        if rule_id not in detected
    ] == []


def test_overlapping_license_names(spark):
    expected = {
        "Licensed CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "GNU General Public License v3 or MIT licence. All rights reserved": [
            "all-rights-reserved",
            "gpl-3",
            "mit",
        ],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "Er kam mit dem Apache. The license plate was reserved.": [],
    }
    assert collect_by_id(
        find_licenses(make_documents(spark, enumerate(expected))), "licenses"
    ) == dict(enumerate(expected.values()))


def test_overlaps_resolve_by_containment_then_priority_then_rule_order(spark):
    rules = [
        LicenseRule("inner", "b", "b", 90),
        LicenseRule("long", "a", "a b c", 20),
        LicenseRule("strong", "c", "c d", 50),
        LicenseRule("twin", "c", "c d", 50),
    ]
    actual = collect_by_id(
        find_licenses(
            make_documents(spark, enumerate(["b", "a b c", "a b c d"])), rules
        ),
        "licenses",
        "score",
    )
    assert actual == {0: (["inner"], 0.9), 1: (["long"], 0.2), 2: (["strong"], 0.5)}


@pytest.mark.parametrize("scan", [redact_secrets, find_licenses])
def test_scans_use_no_python_udfs(spark, sample, capsys, monkeypatch, scan):
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    scan(reports.read_table(spark, sample.folder)).explain()
    assert not re.search("EvalPython|InPandas|InArrow", capsys.readouterr().out)
