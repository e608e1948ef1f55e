import math
import random
from collections import Counter

import pytest

from tests.llm.support import records, table, with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, rows, settings
from voltmart.llm.character_model import ALPHABET_SIZE, fit_character_models
from voltmart.llm.queries import URL_RULES
from voltmart.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls


def create_pages_df(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/1?q=/x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://Éa.com/de/://b.org/": ("Éa.com", "/de/://b.org/", "com/de/", BLOCK),
    }
    actual = rows(
        classify_urls(create_pages_df(spark, expected), URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert {url: tuple(rest) for url, *rest in actual} == expected


def generate_labeled_urls(seed, tlds):
    """Yield alternating non-spam and spam URLs. 25% of words come from the other class, capping accuracy at 93%."""
    rng = random.Random(seed)
    vocabularies = [
        "news science library history garden".split(),
        "casino bonus pills jackpot loans".split(),
    ]
    for i, tld in enumerate(tlds):
        words = [
            rng.choice(vocabularies[i % 2 ^ (rng.random() < 0.25)]) for _ in range(7)
        ]
        yield f"https://{words[0]}.example.{tld}/{'-'.join(words[1:])}"


def test_models_classify_urls_with_no_matching_rule(spark):
    tlds = [f"t{i:03}" for i in range(40)]
    rules = [UrlRule(BLOCK if i % 2 else ALLOW, tld) for i, tld in enumerate(tlds)]
    urls = generate_labeled_urls(0, tlds * 50 + ["net"] * 400)
    actual = records(
        classify_urls(create_pages_df(spark, urls), rules).where("rule IS NULL")
    )
    assert len(actual) == 400
    assert sum((row["verdict"] == BLOCK) == row["page_id"] % 2 for row in actual) >= 340


def test_probabilities_are_calibrated_on_unseen_urls(spark):
    labeled_urls = [
        (url, (ALLOW, BLOCK)[i % 2])
        for i, url in enumerate(generate_labeled_urls(1, ["net"] * 6000))
    ]
    model = fit_url_model(table(spark, labeled_urls, "url string, verdict string"))
    actual = records(
        classify_urls(
            create_pages_df(spark, generate_labeled_urls(2, ["net"] * 4000)),
            [],
            model=model,
        )
    )
    for bin_index in range(3):
        bin_rows = [
            row for row in actual if int(row["block_probability"] * 3) == bin_index
        ]
        predicted_count = sum(row["block_probability"] for row in bin_rows)
        assert sum(row["page_id"] % 2 for row in bin_rows) == pytest.approx(
            predicted_count, abs=40
        )
    assert (
        sum((row["block_probability"] - row["page_id"] % 2) ** 2 for row in actual)
        / len(actual)
        < 0.07
    )


def reference_ngrams(text, order):
    padded = "\x02" * order + text + "\x03"
    return [padded[start : start + order + 1] for start in range(len(text) + 1)]


def reference_ngram_probabilities(texts, order):
    counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in reference_ngrams(text, order)
        for start in range(order + 1)
    )
    context_totals = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count + 1
    return {
        ngram: count / context_totals[ngram[:-1]]
        for ngram, count in counts.items()
        if count > 1
    }


def reference_log_likelihoods(ngram_probs, texts, order):
    context_mass = Counter()
    for ngram, prob in ngram_probs.items():
        context_mass[ngram[:-1]] += prob

    def probability(ngram):
        return (
            ngram_probs.get(ngram, 0)
            + (1 - context_mass[ngram[:-1]]) * probability(ngram[1:])
            if ngram
            else 1 / ALPHABET_SIZE
        )

    return [
        sum(math.log(probability(ngram)) for ngram in reference_ngrams(text, order))
        / (len(text) + 1)
        for text in texts
    ]


def test_ngram_probabilities_match_reference_and_sum_to_one_after_pruning(spark):
    rng = random.Random(1)
    texts = [
        "",
        "é😀\n" * 300,
        *("".join(rng.choices("abc/", k=length)) for length in (1, 255, 256, 257, 700)),
    ]
    examples_df = table(
        spark, [("only", text) for text in texts], "label string, text string"
    )
    models = fit_character_models(examples_df, 2)
    ngram_probs = dict(rows(models.shares.table, "gram", "share"))
    assert ngram_probs == pytest.approx(reference_ngram_probabilities(texts, 2))
    assert "😀\né" in ngram_probs and "😀\n\x03" not in ngram_probs

    seen_chars = {*"".join(texts), "\x03"}
    for context in ("ab", "é😀", "😀\n", "zz"):
        ngrams_df = table(
            spark,
            [("only", context + char) for char in [*seen_chars, "z"]],
            "label string, full_gram string",
        )
        log_probs = dict(
            rows(models.log_probabilities(ngrams_df), "full_gram", "log_probability")
        )
        unseen_mass = (ALPHABET_SIZE - len(seen_chars)) * math.exp(
            log_probs[context + "z"]
        )
        assert unseen_mass + sum(
            math.exp(log_probs[context + char]) for char in seen_chars
        ) == pytest.approx(1)


def test_scores_use_all_repeated_ngrams_in_large_model(spark):
    # Each synthetic random path appears in two URLs, so most of its n-grams occur only twice.
    rng = random.Random(2)
    paths = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=400))
        for _ in range(400)
    ]
    labeled_urls = [
        (f"http://{host}.example/{path}", (ALLOW, BLOCK)[i % 2])
        for i, path in enumerate(paths)
        for host in "ab"
    ]
    examples_df = table(spark, labeled_urls, "url string, verdict string")
    training_rows = rows(examples_df.where("pmod(xxhash64(url), 5) != 0"))
    probs_by_label = [
        reference_ngram_probabilities(
            [url for url, verdict in training_rows if verdict == label], 4
        )
        for label in (ALLOW, BLOCK)
    ]
    assert sum(map(len, probs_by_label)) > 250_000

    urls = [
        "",
        "http://é😀.example/",
        *(f"http://c.example/{path}" for path in paths[:40]),
    ]
    allow_scores, block_scores = (
        reference_log_likelihoods(ngram_probs, urls, 4)
        for ngram_probs in probs_by_label
    )
    actual = dict(
        rows(
            classify_urls(
                create_pages_df(spark, urls), [], model=fit_url_model(examples_df)
            ),
            "url",
            "score",
        )
    )
    assert actual == pytest.approx(
        {
            url: block - allow
            for url, allow, block in zip(urls, allow_scores, block_scores)
        },
        abs=1e-9,
    )


def test_scores_are_unchanged_when_broadcast_is_disabled(spark):
    urls = [
        None,
        "",
        *["http://a.net/" + "é" * 500_000] * 2,
        *generate_labeled_urls(3, ["org", "com", "net", "net"] * 50),
    ]
    rules = [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "com")]
    baseline = rows(
        classify_urls(with_conflicting_columns(create_pages_df(spark, urls)), rules),
        "page_id",
        "score",
        "verdict",
    )
    assert [page_id for page_id, *_ in baseline] == list(range(len(urls)))
    assert baseline[0][1] == baseline[1][1] != baseline[2][1] == baseline[3][1]
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            rows(
                classify_urls(create_pages_df(spark, urls).repartition(5), rules),
                "page_id",
                "score",
                "verdict",
            )
            == baseline
        )


def test_edge_case_urls_match_no_rule_and_are_allowed_without_training_data(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "http://a.org",
        "http://a.org",
        "http://a.net/" + "é" * 500_000,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(create_pages_df(spark, urls)), URL_RULES
    )
    actual = rows(
        classified_df, "page_id", "host", "rule", "verdict", "block_probability", "key"
    )
    hosts = ["", "", "", "a.org", "a.org", "a.net"]
    assert actual == [
        (page_id, host, None, ALLOW, 0.5, "extra") for page_id, host in enumerate(hosts)
    ]


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules = [UrlRule(ALLOW, "a.org"), UrlRule(BLOCK, "a.org")]
    assert rows(
        classify_urls(create_pages_df(spark, ["http://a.org/"]), rules), "verdict"
    ) == [(BLOCK,)]
    assert classify_urls(create_pages_df(spark, []), []).isEmpty()
