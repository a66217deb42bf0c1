import math
import random

import pyarrow as pa
import pytest

from crm_lake.llm.queries import toxicity_scores
from crm_lake.llm.toxic_features import FEATURES, Lexicon, text_features
from crm_lake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import area_under_curve, documents, generate_words
from tests.support import frame, rows

# Synthetic insults invented for these tests.
INSULTS = ["grelsnit", "vorplash", "zwistler", "chafflot"]
LABELS_SCHEMA = "doc_id long, toxic int"


def extract_features(*texts: str | None) -> list[dict[str, float]]:
    lexicon = Lexicon(
        *(
            pa.table({"term": [term], "severity": [0.8]})
            for term in ("grelsnit", "vorpl")
        )
    )
    return [
        dict(zip(FEATURES, row))
        for row in text_features(pa.array(texts, pa.string()), lexicon)
    ]


def test_features_match_hand_computed_values():
    toxic, insult_only, pronoun_only, blank, null = extract_features(
        "YOU utter Grelsnit!! vorplashed", "grelsnit", "you", " ", None
    )
    assert toxic == pytest.approx(
        {
            "log_words": math.log(5),
            "second_person_rate": 0.25,
            "second_person_proximity": 0.4,
        }
        | {f"{kind}_total": 0.8 for kind in ("word", "stem")}
        | {f"{kind}_worst": 0.8 for kind in ("word", "stem")}
        | {f"{kind}_severe": 1 for kind in ("word", "stem")}
        | {f"{kind}_density": 0.2 for kind in ("word", "stem")}
        | {
            "capitals_rate": 0.25,
            "punctuation_rate": 0.5,
            "exclamation_rate": 0.25,
            "obfuscation_rate": 0,
        }
    )
    assert (
        insult_only["second_person_proximity"]
        == pronoun_only["second_person_proximity"]
        == 0
    )
    assert not any(
        [*blank.values(), *null.values(), *extract_features(None)[0].values()]
    )


def test_detects_obfuscated_words():
    for features in extract_features("gr3l$n1t", "g.r.e.l.s.n.i.t", "such_a_grelsnit"):
        assert features["word_worst"] == 0.8 and features["obfuscation_rate"] == 1


def test_model_learns_lexicon_and_scores_without_truncation(spark):
    rng = random.Random(1)

    def generate_text(n_words: int, is_toxic: bool) -> str:
        return " ".join(
            generate_words(rng, n_words, 3000) + rng.sample(INSULTS, 2) * is_toxic
        )

    train_rows = [
        (i, generate_text(rng.randint(5, 300), i % 4 == 0)) for i in range(600)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (600, 0),
        (9999, 1),
    ]
    train_df = documents(spark, [*train_rows, train_rows[3], (600, None), (None, "x")])
    model = train_toxicity_model(
        train_df, documents(spark, labels, LABELS_SCHEMA), max_examples=550
    )

    clean_rows = [
        (1, generate_text(80, False)),
        (2, None),
        (3, ""),
        (None, generate_text(50_000, False)),
    ]
    toxic_rows = [
        (4, generate_text(80, True)),
        (5, generate_text(50_000, True)),
        (6, "a GRELSNIT, a v0rpl@sh!"),
    ]
    test_df = documents(spark, (clean_rows + toxic_rows) * 2)
    scored = rows(score_toxicity(test_df, model), "doc_id", "predicted", "score")
    assert [row[:2] for row in scored[::2]] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 1),
        (6, 1),
    ]
    assert scored[::2] == scored[1::2] and all(0 <= row[2] <= 1 for row in scored)
    assert rows(drop_toxic(test_df, model)) == rows(documents(spark, clean_rows * 2))
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1)], 1.0)])
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity_model(docs_df, frame(spark, LABELS_SCHEMA, labels))
    assert rows(score_toxicity(docs_df, model), "score") == [(score,), (score,)]


def test_holdout_scores_meet_f1_auc_and_brier_thresholds(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    holdout_df = (
        toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predictions = rows(holdout_df, "score", "toxic", "predicted")
    true_positives = sum(toxic and predicted for _, toxic, predicted in predictions)
    assert (
        2
        * true_positives
        / sum(toxic + predicted for _, toxic, predicted in predictions)
        >= 0.93
    )
    assert area_under_curve([row[:2] for row in predictions]) >= 0.97
    assert (
        sum((score - toxic) ** 2 for score, toxic, _ in predictions) / len(predictions)
        <= 0.02
    )
