import random

import pytest

from cartera.llm import queries
from cartera.llm.toxicity import drop_toxic, toxicity_score, train_toxicity_model
from cartera.sources.literals import literal_rows
from tests.llm.corpus import create_corpus_df, apply_random_edits, prose
from tests.support import row_multiset, collect_rows, collect_values

# Synthetic insults, built from the same syllables as the surrounding synthetic prose.
INSULTS = ["kalomirentu", "shaistorvélo", "ñoñotukami", "renrenorlosha"]


def abusive(draw, words):
    return " ".join(
        f"{prose(draw, 29)} {draw.choice(INSULTS)}" for _ in range(words // 30)
    )


def create_labels_df(spark, labels):
    return literal_rows(spark, labels, "doc_id BIGINT, toxic INT")


def score_texts(spark, model, texts):
    docs = create_corpus_df(spark, list(enumerate(texts)))
    return collect_values(
        docs.withColumn("score", toxicity_score(model)).orderBy("doc_id"), "score"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    duplicated_text = f"{abusive(rng, 90)} a harmless curiosity {abusive(rng, 30)}"
    texts = [abusive(rng, rng.randint(60, 240)) for _ in range(80)]
    texts += [apply_random_edits(rng, duplicated_text, 1) for _ in range(20)]
    texts += [prose(rng, rng.randint(20, 300)) for _ in range(500)] + [None, ""]
    labels = [
        *((n, int(n < 100)) for n in range(len(texts))),
        (None, 1),
        (7, None),
        (9_999, 1),
    ]
    docs = create_corpus_df(spark, list(enumerate(texts)))
    return train_toxicity_model(docs, create_labels_df(spark, labels * 2))


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(7)
    scores = score_texts(
        spark,
        model,
        [generate(rng, 120) for generate in (abusive, prose) for _ in range(100)],
    )
    assert sum(score >= 0.5 for score in scores[:100]) >= 98
    assert sum(score >= 0.5 for score in scores[100:]) <= 1


def test_scores_long_text_in_full_ignoring_case_and_punctuation(spark, model):
    rng = random.Random(8)
    clean_prefix = prose(rng, 40_000)
    toxic_suffix = f"{INSULTS[0].upper()}!! {prose(rng, 9)} " * 400
    clean_score, toxic_score = score_texts(
        spark, model, [clean_prefix, f"{clean_prefix} {toxic_suffix}"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_does_not_overfit_to_rare_words_in_near_duplicates(spark, model):
    assert score_texts(spark, model, ["a harmless curiosity ka lo mi " * 30])[0] < 0.5


def test_learns_insult_stem_from_few_examples_with_varying_suffixes(spark):
    def generate_inflected_text():
        # "zzapf" is a placeholder for the stem of an insult.
        return " ".join(
            f"{prose(rng, 20)} zzapf{rng.randrange(10**6)}" for _ in range(5)
        )

    rng = random.Random(10)
    texts = [generate_inflected_text() for _ in range(5)] + [
        prose(rng, 105) for _ in range(45)
    ]
    labels = create_labels_df(spark, [(n, int(n < 5)) for n in range(len(texts))])
    model = train_toxicity_model(
        create_corpus_df(spark, list(enumerate(texts))), labels
    )
    unseen_texts = [generate_inflected_text() for _ in range(20)] + [
        prose(rng, 105) for _ in range(20)
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, unseen_texts)] == [
        True
    ] * 20 + [False] * 20


def test_texts_without_words_score_zero_and_rows_are_filtered_independently(
    spark, model
):
    assert score_texts(spark, model, [None, "", " ?! "]) == [0, 0, 0]
    toxic_text = abusive(random.Random(9), 150)
    docs = create_corpus_df(
        spark, [(1, "ka"), (1, "ka"), (1, toxic_text), (None, toxic_text), (None, None)]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df, "doc_id", "score") == {
        (1, "own score"): 2,
        (None, "own score"): 1,
    }
    assert collect_rows(drop_toxic(create_corpus_df(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)], [(1, 1), (2, 0)]])
def test_insufficient_training_data_still_produces_valid_scores(spark, labels):
    docs = create_corpus_df(spark, [(1, "?"), (2, "lo mi")])
    (score,) = score_texts(
        spark, train_toxicity_model(docs, create_labels_df(spark, labels)), ["ka"]
    )
    assert 0 <= score <= (len(set(dict(labels).values())) == 2)


def test_recall_and_false_positive_rate_on_held_out_sample(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_corpus_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(labelled_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
