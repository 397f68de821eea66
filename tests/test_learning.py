import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col

from mailframe.functions.text import tokenize_words
from mailframe.learning.classifiers import predict_junk_scores, suggest_categories
from mailframe.learning.clusters import cluster_hosts
from mailframe.learning.forecast import forecast_volume
from mailframe.learning.topics import compute_monthly_topics, cluster_topics_by_month
from mailframe.plans import estimating
from mailframe.schemas import ADDRESSES, HOSTS, JOB_MAIL, MANIFEST, MESSAGES
from mailframe.sources.scratch import materialize
from tests.support.plain_mail import clean_key
from tests.support.rows import (
    NOON,
    address,
    to_multiset,
    create_df,
    host,
    manifest_entry,
    load,
    message,
)

CUTOFF = date(2018, 1, 1)
LATER = datetime(2018, 1, 1)
KNOWN_CATEGORIES = {"spam", "recruiter", "newsletter", "shop", "work", "personal"}


def stored_categories(data_dir) -> dict:
    return {row["host_name"]: row["category"] for row in load(data_dir, HOSTS)}


def create_mail_dfs(spark, texts: list[tuple[str, str]]):
    """Create the messages and addresses DataFrames from (sender host, body) pairs."""
    messages = [message(uid, body=body) for uid, (_, body) in enumerate(texts)]
    senders = [address(uid, "from", f"x@{name}") for uid, (name, _) in enumerate(texts)]
    return create_df(spark, MESSAGES, messages), create_df(
        spark, ADDRESSES, senders * 2
    )


def scores_by_uid(spark, messages) -> dict:
    scored_df = predict_junk_scores(create_df(spark, MESSAGES, messages), CUTOFF)
    return {row.uid: row.junk_score for row in scored_df.collect()}


def test_tokenizer_strips_markup_but_keeps_text_between_angle_brackets(spark):
    cases = {
        "pay < 90k is low.\nOffer follows.\n> quoted": "pay is low offer follows quoted",
        "if a <b and more\n> reply, mail <ann@x.example>": "if and more reply mail ann example",
        '<!DOCTYPE html><p class="a > b"\n id=top>Real<br/>text</p><!-- note -->': "real text",
        "<!-- never closed " * 20_000: "never closed " * 20_000,
    }
    tokens_df = spark.createDataFrame(zip(cases), "text string").select(
        "text", tokenize_words(col("text"))
    )
    assert dict(tokens_df.collect()) == {
        text: expected.split() for text, expected in cases.items()
    }


def test_junk_classifier_has_high_auc_on_held_out_mail(spark, data_dirs):
    rows = estimating.junk_message_classifier(spark, data_dirs["large"]).collect()
    scores, is_junk = (
        pd.Series([row[c] for row in rows]) for c in ("junk_score", "is_junk")
    )
    num_pos, num_neg = is_junk.sum(), (~is_junk).sum()
    roc_auc = (scores.rank()[is_junk].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )
    assert scores.between(0, 1).all()
    assert roc_auc >= 0.9


def test_junk_scores_depend_only_on_text(spark):
    scores = scores_by_uid(
        spark,
        [
            message(1, '"Bulk Mail"', body="win a prize"),
            message(2, body="meeting notes"),
            message(3, "Sent", body="prize", internal_date=LATER),
            message(4, body="prize", internal_date=LATER),
            message(5, "Bulk Mail", account="bob", body="prize", internal_date=None),
            message(6, body="", internal_date=LATER),
            message(7, body="meeting " * 50_000 + "unheard", internal_date=LATER),
        ],
    )
    assert scores.keys() == {4, 5, 6, 7}
    assert 1 > scores[4] == scores[5] > scores[6] > scores[7] > 0


@pytest.mark.parametrize(
    ("folders", "score"), [(["Inbox"], 0), (["Bulk Mail"], 1), ([], 0)]
)
def test_junk_scores_with_single_class_or_empty_training_set(spark, folders, score):
    training_rows = [message(1, folder, body="word") for folder in folders]
    assert scores_by_uid(spark, [*training_rows, message(2, internal_date=LATER)]) == {
        2: score
    }


def test_category_classifier_has_high_accuracy_on_held_out_hosts(spark, data_dirs):
    categories = stored_categories(data_dirs["large"])
    rows = estimating.host_category_classifier(spark, data_dirs["large"]).collect()
    is_correct = [
        row.predicted_category == categories[row.host_name]
        for row in rows
        if row.is_held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.8
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert {categories[row.host_name] for row in rows if not row.is_held_out} == {
        None,
        "??",
    }


def test_held_out_labels_do_not_leak_into_predictions(spark):
    mail_dfs = create_mail_dfs(
        spark, [("a", "sale"), ("bb", "agenda"), ("ccc", "sale"), ("dddd", "agenda")]
    )

    def predict(*labels):
        hosts_df = create_df(
            spark, HOSTS, map(host, ["a", "bb", "ccc", "dddd"], labels)
        )
        return sorted(suggest_categories(*mail_dfs, hosts_df).collect())

    predictions = predict("shop", "work", "shop", None)
    assert [row[:3] for row in predictions] == [
        ("ccc", True, "shop"),
        ("dddd", False, "work"),
    ]
    assert predict("shop", "work", "spam", "??") == predictions
    untrained_predictions = predict("Shop", "", "spam", None)
    assert untrained_predictions == [
        ("ccc", True, None, None),
        ("dddd", False, None, None),
    ]


def test_clusters_have_high_purity_against_curated_categories(spark, data_dirs):
    categories = stored_categories(data_dirs["large"])
    counts_by_cluster = defaultdict(Counter)
    for row in estimating.sender_host_clusters(spark, data_dirs["large"]).collect():
        assert row.cluster_id in range(12)
        if categories.get(row.host_name) in KNOWN_CATEGORIES:
            counts_by_cluster[row.cluster_id][categories[row.host_name]] += 1
    majority_count = sum(max(counts.values()) for counts in counts_by_cluster.values())
    assert (
        majority_count / sum(counts.total() for counts in counts_by_cluster.values())
        >= 0.7
    )


@pytest.mark.parametrize(
    "texts", [[("a", "")], [("a", "one"), ("a", "two"), ("b", ""), ("c", "two")]]
)
def test_fewer_hosts_than_clusters(spark, texts):
    rows = cluster_hosts(*create_mail_dfs(spark, texts)).collect()
    assert {row.host_name: row.num_messages for row in rows} == Counter(
        name for name, _ in texts
    )
    assert all(row.cluster_id in range(12) for row in rows)


def test_recovers_synthetic_topics_and_their_shares(spark):
    texts = [("jobs", "the python backend role")] * 30 + [
        ("jobs", "the night nurse role")
    ] * 10
    mail_dfs = create_mail_dfs(spark, [*texts, ("jobs", ""), ("shop", "sale")])
    hosts_df = create_df(
        spark, HOSTS, [host("jobs", "recruiter"), host("shop", "shop")]
    )
    rows = (
        compute_monthly_topics(*mail_dfs, hosts_df, topics=2).drop("topic_id").collect()
    )
    assert to_multiset(rows) == to_multiset(
        [
            (NOON.date(), "backend, python, role", 30, 30 / 41),
            (NOON.date(), "night, nurse, role", 10, 10 / 41),
            (NOON.date(), None, 1, 1 / 41),
        ]
    )


def test_recovers_topics_despite_noise_and_long_boilerplate_footers(spark):
    def build_vocabulary(prefix: str, size: int) -> list[str]:
        return [prefix + chr(97 + n // 26) + chr(97 + n % 26) for n in range(size)]

    rng = random.Random(1)
    topic_sizes = {"code": 150, "care": 100, "haul": 50}
    footers = [
        " ".join(build_vocabulary(prefix, 40))
        for prefix in ("legal", "optout", "equal")
    ]
    documents = [
        rng.sample(build_vocabulary(topic, 15), 6)
        + rng.sample(build_vocabulary("noise", 200), 15)
        for topic, size in topic_sizes.items()
        for _ in range(size)
    ]
    mail_dfs = create_mail_dfs(
        spark,
        [("jobs", f"{' '.join(words)}\n{rng.choice(footers)}") for words in documents],
    )
    hosts_df = create_df(spark, HOSTS, [host("jobs", "recruiter")])
    rows = compute_monthly_topics(*mail_dfs, hosts_df, topics=3).collect()
    actual = [
        ({word[:4] for word in row.top_words.split(", ")}, row.num_messages)
        for row in rows
    ]
    assert sorted(actual, key=lambda pair: -pair[1]) == [
        ({topic}, size) for topic, size in topic_sizes.items()
    ]


def test_task_count_scales_with_word_count_and_preserves_weights(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("mailframe.learning.topics.materialize", spy_materialize)
    monkeypatch.setattr("mailframe.learning.topics.WORDS_PER_TASK", 300)
    num_messages = 200 * spark.sparkContext.defaultParallelism
    subjects = ["python backend"] * 3 + ["night nurse"]
    messages = [
        message(uid, subject=subjects[uid % 4], body="regards")
        for uid in range(num_messages)
    ]
    topics_df = cluster_topics_by_month(
        create_df(spark, MESSAGES, messages + messages[:5]), ["uid"], topics=2
    )
    assert to_multiset(topics_df, ["top_words", "share"]) == to_multiset(
        [("backend, python, regards", 0.75), ("night, nurse, regards", 0.25)]
    )

    [word_weights_df] = [df for df in materialized_dfs if "word" in df.columns]
    rows_per_task = word_weights_df.groupBy("_metadata.file_name").count().collect()
    assert max(row["count"] for row in rows_per_task) <= 2 * 300
    weight_totals = dict(word_weights_df.groupBy("word").sum("weight").collect())
    assert len(weight_totals) == 5 and weight_totals == pytest.approx(
        dict.fromkeys(weight_totals, 1)
    )


def test_topic_shares_sum_to_one_per_month(spark, data_dir):
    shares = Counter()
    for row in estimating.recruiter_mail_topics(spark, data_dir).collect():
        assert bool(row.top_words) == (row.topic_id is not None)
        shares[row.month_start] += row.share
    assert shares and shares == pytest.approx(dict.fromkeys(shares, 1))


def test_job_mail_topics_count_each_message_once_and_exclude_footer_words(
    spark, data_dirs
):
    rows = estimating.job_mail_topics(spark, data_dirs["medium"]).collect()
    mail_ids = {row["mail_id"] for row in load(data_dirs["medium"], JOB_MAIL)}
    assert sum(row.num_messages for row in rows) == len(mail_ids)
    top_words = {word for row in rows for word in (row.top_words or "").split(", ")}
    assert "forklift" in top_words and top_words.isdisjoint(
        ["unsubscribe", "confidential", "vcalendar"]
    )


# 2019 has unpredictable spikes: even its actual per-account mean gives an error ratio of 0.72.
@pytest.mark.parametrize(
    ("year", "error_ratio"), [(2017, 0.7), (2018, 0.7), (2019, 0.95)]
)
def test_forecast_beats_seasonal_naive_baseline(spark, data_dirs, year, error_ratio):
    arrivals = {
        (clean_key(row), row["internal_date"].date().replace(day=1))
        for row in load(data_dirs["large"], MANIFEST)
    }
    volumes = Counter((key[0], month) for key, month in arrivals)
    rows = estimating.account_volume_forecast(
        spark, data_dirs["large"], date(year, 1, 1)
    ).collect()
    assert len(rows) == 12 * len(
        {account for account, month in volumes if month.year < year}
    )

    model_error = naive_error = 0
    for account, month, actual, forecast in rows:
        assert actual == volumes[account, month]
        model_error += (forecast - actual) ** 2
        naive_error += (volumes[account, month.replace(year=year - 1)] - actual) ** 2
    assert model_error <= error_ratio * naive_error


def test_forecast_extrapolates_trend_without_leaking_future_data(spark):
    history_rows = [
        manifest_entry(month * 100 + n, internal_date=datetime(2017, month, 1))
        for month in range(1, 13)
        for n in range(month)
    ]
    future_rows = [
        manifest_entry(1, internal_date=LATER),
        manifest_entry(1, account="new", internal_date=LATER),
    ]
    forecast_df = forecast_volume(
        create_df(spark, MANIFEST, history_rows * 2 + future_rows), CUTOFF, months=2
    )
    assert sorted(forecast_df.collect()) == [
        ("ann", date(2018, 1, 1), 1, 13.0),
        ("ann", date(2018, 2, 1), 0, 14.0),
    ]


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [
        ([10], 10),
        (range(10, 120, 10), 120),
        (range(10, 130, 10), 130),
        ([30, 10, 50, 11, 31], 27),
    ],
)
def test_forecast_handles_any_history_length(spark, volumes, expected):
    arrivals = [
        manifest_entry(month * 1_000 + n, internal_date=datetime(2017, month, 1))
        for month, volume in enumerate(volumes, start=13 - len(volumes))
        for n in range(volume)
    ]
    [row] = forecast_volume(
        create_df(spark, MANIFEST, arrivals), CUTOFF, months=1
    ).collect()
    assert row.forecast_messages == pytest.approx(expected, abs=1)
