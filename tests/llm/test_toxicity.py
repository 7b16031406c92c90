"""Test the clause grammar on single sentences, and the trained model on held-out documents.

The abusive sentences and words in this file are synthetic test data.
"""

import random

import pytest

from perkwise.llm import jobs
from perkwise.llm.abuse_grammar import ClauseScorer, build_clause_grammar
from perkwise.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from perkwise.llm.transducers import Transducer
from tests.llm.corpus_data import TEXT_SCHEMA, random_text, table, with_clashing_columns

LABEL_SCHEMA = "doc_id long, toxic int"
CLAUSE_WEIGHTS = {
    "What a lovely day.": [],
    "Idiot!": [1],
    "You are an idiot.": [2],
    "You’re such a total IDIOT": [3],
    "You are not an idiot.": [0.2],
    "You're never not stupid": [2],
    "It is not fair, idiot": [1],
    "The article said idiot.": [0.2],
    'The sign read "Go away. Idiot" but who cares': [0.2],
    "I will kill you.": [3],
    "I will never hurt you": [0.3],
    "This will kill the process.": [],
    "Not here. You idiot; a moron": [2, 1],
    "I said you are an idiot.": [2],
    "The paper claimed I said idiot.": [0.2],
}
OBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "you idioooot": "you idiot",
    "you asssssh0le": "you asshole",
    "you id\u200bi\u00adot": "you idiot",
    "you m\u043er\u043en": "you moron",
    "you ＩＤＩＯＴ": "you idiot",
    "I will ki11 you": "I will kill you",
    "you $cum": "you scum",
    "you b@$tard": "you bastard",
    "you @moron": "you moron",
    "you i.d.i.o.t. Go": "you idiot. Go",
    "you m-0-r-o-n": "you moron",
    "you j_e_r_k": "you jerk",
    "I will not k*i*l*l you": "I will not kill you",
}


@pytest.fixture(scope="module")
def reader():
    return ClauseScorer(build_clause_grammar())


@pytest.mark.parametrize("sentence", CLAUSE_WEIGHTS)
def test_clause_weights_reflect_target_negation_and_reported_speech(reader, sentence):
    assert reader.read(sentence)[0] == pytest.approx(CLAUSE_WEIGHTS[sentence])


@pytest.mark.parametrize("sentence", OBFUSCATION_CASES)
def test_obfuscated_abuse_scores_same_as_plain_text(reader, sentence):
    assert (
        reader.read(sentence) == reader.read(OBFUSCATION_CASES[sentence])
        and reader.read(sentence)[0]
    )


def test_numbers_and_doubled_letters_are_not_treated_as_obfuscation():
    scorer = ClauseScorer(build_clause_grammar(), insults=["toast"])
    assert scorer.read("You need a looser fit, sooo order part 70457")[0] == []
    assert scorer.read("You t0457")[0] == [2]


def test_prices_addresses_and_abbreviations_are_not_treated_as_obfuscation():
    scorer = ClauseScorer(build_clause_grammar(), insults=["toast", "sites"])
    assert (
        scorer.read(
            "You owe $1735 or $70457 for v7.0.4.5.7, so r.s.v.p. to us@example.org"
        )[0]
        == []
    )
    assert scorer.read("Not plan a.Idiot")[0] == [1]


def test_composition_multiplies_weights_along_paths_and_sums_across_paths():
    optional_uppercase = Transducer(
        0, lambda state, symbol: [(symbol, 0, 1.0), (symbol.upper(), 0, 3.0)]
    )
    exactly_one_uppercase = Transducer(
        0,
        lambda n, symbol: [(symbol, min(n + symbol.isupper(), 2), 0.5)],
        lambda n: float(n == 1),
    )
    assert optional_uppercase.then(exactly_one_uppercase).acceptor("ab").weigh(
        "aba"
    ) == pytest.approx(3 * 3.0 * 0.5**3)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark):
    toxic_text = "You are an idiot. I will kill you."
    rows = [
        (1, None),
        (2, ""),
        (None, "Hello"),
        (3, toxic_text),
        (3, toxic_text),
        (4, f"{random_text(1, 60_000)}. {toxic_text}"),
    ]
    documents_df = with_clashing_columns(
        table(
            spark, [*rows, (5, "She said that nobody is an idiot here.")], TEXT_SCHEMA
        )
    )
    scores = score_toxicity(documents_df).collect()
    assert len(scores) == 7 and all(0 < row.score < 1 for row in scores)
    assert sorted(row.doc_id for row in scores if row.score >= 0.5) == [3, 3, 4]
    filtered_df = drop_toxic(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes and {
        row.doc_id for row in filtered_df.collect()
    } == {1, 2, None, 5}


def test_detects_insult_next_to_invalid_utf8(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, 'you ' || string(X'FF') || 'idiot' AS text"
    )
    assert score_toxicity(invalid_utf8_df).first().clause_weight == 2


def test_fit_learns_insult_variants_but_not_terms_from_near_duplicates(spark):
    rng = random.Random(4)

    def make_text(seed, toxic):
        return random_text(seed, 60) + "".join(
            f". grub{random_text(rng.random(), 1)}" for _ in range(3 * toxic)
        )

    rows = [(n, make_text(n, n % 8 == 0)) for n in range(240)]
    rows += [(n, f"bystander {rows[0][1]} {n}") for n in range(1000, 1060)]
    labels = [(n, int(n % 8 == 0 or n >= 1000)) for n, _ in rows] + [
        (1, 1),
        (2, None),
        (None, 1),
    ]
    model = fit_toxicity(
        *(
            with_clashing_columns(table(spark, *args))
            for args in ((rows, TEXT_SCHEMA), (labels, LABEL_SCHEMA))
        )
    )
    assert model.insults and all(term.startswith("grub") for term in model.insults)
    held_out_df = table(
        spark,
        [(toxic, make_text(5000 + toxic, toxic)) for toxic in (0, 1)],
        TEXT_SCHEMA,
    )
    assert [row.doc_id for row in drop_toxic(held_out_df, model).collect()] == [0]


def test_empty_input_returns_default_model_and_no_scores(spark):
    empty_df = table(spark, [], TEXT_SCHEMA)
    assert (
        fit_toxicity(empty_df, table(spark, [], LABEL_SCHEMA)) == ToxicityModel()
        and score_toxicity(empty_df).isEmpty()
    )


def test_held_out_recall_meets_thresholds_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels_df = jobs.read_table(spark, small_dir, "labels")
    jobs.read_table(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_df = labels_df.withColumn(
        "toxic", (labels_df.toxic.cast("boolean") != jobs.is_held_out()).cast("int")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert jobs.train_toxicity_model(spark, str(tmp_path)) == jobs.train_toxicity_model(
        spark, small_dir
    )

    held_out = (
        jobs.toxicity_scores(spark, small_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        predictions = [row.predicted for row in held_out if row.toxic == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
