"""Test pattern spans against Python's regular expressions, and the randomness tests on random and ordinary tokens.

All credentials in this file are fake.
"""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import avg, col, expr, lit, size

from perkwise.llm import jobs
from perkwise.llm.randomness import (
    chi_squared_tail,
    randomness_battery,
    two_sided_normal_tail,
)
from perkwise.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus_data import (
    TEXT_SCHEMA,
    sort_rows,
    random_text,
    table,
    with_clashing_columns,
)
from tests.plan_watch import uses_python, watching_plans

BASE62 = string.ascii_letters + string.digits
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
ORDINARY_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalization",
    "AbstractSingletonProxyFactoryBean",
    "src/main/resources/application",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "state-of-the-art-language-models",
    "-" * 30,
    "0" * 21,
    "aB3" * 9,
    BASE62,
]


def random_token(seed, alphabet=BASE62, length=32):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "ToKeN",
        "api_key",
        "apikey",
        "paſſwd",
        "=",
        " = ",
        *':" \n😀é',
        "AKIA",
        "abc",
        "AB12" * 4,
    ]
    rows = [
        (n, "".join(rng.choices([*parts, "0a1b2c3d4e5f"], k=60))) for n in range(300)
    ]
    rows += [
        (1, None),
        (None, ""),
        rows[0],
        (2, "token=token = abcdefgh"),
        (3, "f" * 23),
        (4, "f" * 24),
    ]
    rows += [
        (
            5,
            "😀 secret: 'hunter22' " * 3000
            + random_text(1, 20_000)
            + " AKIA"
            + "Q" * 16,
        )
    ]
    with watching_plans(spark) as plans:
        results = scan_secrets(
            with_clashing_columns(table(spark, rows, TEXT_SCHEMA))
        ).collect()
    assert not any(map(uses_python, plans.values()))
    actual = (
        (doc_id, [tuple(span) for span in spans if span.kind != "random"])
        for doc_id, spans in results
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, pattern_spans(text)) for doc_id, text in rows
    )


def test_tail_probabilities(spark):
    tails = [
        *(two_sided_normal_tail(lit(z)) for z in (0.0, -1.96, 9.0)),
        chi_squared_tail(lit(24.996), lit(15)),
    ]
    *normal, chi_squared = spark.range(1).select(*tails).first()
    assert normal == pytest.approx(
        [math.erfc(z / math.sqrt(2)) for z in (0, 1.96, 9)], rel=1e-6, abs=0
    )
    assert chi_squared == pytest.approx(0.05, abs=1e-3)


def test_random_tokens_get_correct_encoding_and_low_rejection_rate(spark):
    alphabets = {
        "decimal": string.digits,
        "base16": "0123456789ABCDEF",
        "base32": string.ascii_uppercase + "234567",
    }
    alphabets |= {"base36": string.ascii_lowercase + string.digits, "base62": BASE62}
    rows = [
        (name, random_token(seed, alphabet))
        for name, alphabet in alphabets.items()
        for seed in range(300)
    ]
    tokens_df = table(spark, rows, "drawn_from string, token string")
    result_df = tokens_df.withColumn("tests", randomness_battery(col("token")))
    rate_exprs = (
        avg(expr(sql).cast("int"))
        for sql in ("tests.encoding = drawn_from", "tests.p_value < 0.05")
    )
    for _, encoding_accuracy, rejection_rate in (
        result_df.groupBy("drawn_from").agg(*rate_exprs).collect()
    ):
        assert encoding_accuracy > 0.95 and rejection_rate < 0.09


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = {
        "p_uniform": random_token(1, "0f", 40),
        "p_runs": "08192a3b4c5d6e7f" * 2,
        "p_serial": "0123456789abcdeffedcba9876543210",
    }
    p_values_df = spark.range(1).select(
        *(randomness_battery(lit(token))[name] for name, token in tokens.items())
    )
    assert max(p_values_df.first()) < 1e-4


def test_flags_random_tokens_but_not_ordinary_tokens(spark):
    secrets = [random_token(seed, BASE62 + "-_", 20 + seed % 40) for seed in range(200)]
    spans_by_doc = dict(
        scan_secrets(
            table(
                spark,
                enumerate(f"é {t}." for t in ORDINARY_TOKENS + secrets),
                TEXT_SCHEMA,
            )
        ).collect()
    )
    assert [token for n, token in enumerate(ORDINARY_TOKENS) if spans_by_doc[n]] == []
    detected = [
        spans_by_doc[n] == [("random", 2, 2 + len(token))]
        for n, token in enumerate(secrets, len(ORDINARY_TOKENS))
    ]
    assert sum(detected) >= 196


def test_redacts_16_to_19_character_keys_but_not_words_of_same_length(spark):
    words = [
        "responsibilities",
        "characterization",
        "misunderstanding",
        "telecommunications",
        "incomprehensibility",
    ]
    words += [
        "Geschwindigkeiten",
        "Krankenversicherung",
        "desafortunadamente",
        "state-of-the-art",
        "MAX_RETRY_ATTEMPTS",
    ]
    words += [
        "RankingEvaluator",
        "expectedClassName",
        "indexToStringPath",
        "getElementsByName",
    ]
    # The keys are synthetic test data.
    alphabets = (BASE62, string.ascii_uppercase + "234567")
    keys = [
        random_token(seed, alphabet, 16 + seed % 4)
        for alphabet in alphabets
        for seed in range(8)
    ]
    texts = [f"é {token}." for token in words + keys]
    redacted = [
        text
        for _, text in sorted(
            redact_secrets(table(spark, enumerate(texts), TEXT_SCHEMA)).collect()
        )
    ]
    assert redacted == texts[: len(words)] + ["é [REDACTED]."] * len(keys)


def test_short_words_do_not_affect_detection_of_longer_keys(spark):
    # The keys and words are synthetic test data.
    keys = [(seed, random_token(seed, length=24)) for seed in range(200)]
    words = [
        (None, random_token(seed, string.ascii_lowercase, 17)) for seed in range(1000)
    ]
    spans_by_doc = dict(
        scan_secrets(table(spark, keys + words, TEXT_SCHEMA))
        .where(size("spans") > 0)
        .collect()
    )
    assert spans_by_doc == {seed: [("random", 0, 24)] for seed, _ in keys}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    filler = "😀" + random_text(1, 700)
    digest = random_token(1, "0123456789abcdef", 40)
    redactions = {
        f'{filler} token = "{digest}" {filler} {random_token(2)}': f'{filler} [REDACTED]" {filler} [REDACTED]',
        "password=hunter22": "[REDACTED]",
    }
    texts = [*redactions, *redactions, filler, "", None]
    documents_df = with_clashing_columns(
        table(
            spark, [(None, text, -1) for text in texts], f"{TEXT_SCHEMA}, n_chars long"
        )
    )
    redacted_df = redact_secrets(documents_df, length_column="n_chars")
    assert redacted_df.dtypes == documents_df.dtypes
    expected = [
        (redactions[text], len(redactions[text])) if text in redactions else (text, -1)
        for text in texts
    ]
    assert sort_rows(redacted_df.select("text", "n_chars").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_secrets(spark):
    assert scan_secrets(table(spark, [], TEXT_SCHEMA)).isEmpty()


def test_report_contains_spans_counts_and_digest(spark, small_dir):
    texts = dict(
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = jobs.secret_report(spark, small_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in pattern_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in PATTERNS
        )
        assert set(spans) <= set(row.spans.split(","))
