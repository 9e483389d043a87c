import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    make_docs_df,
    lower,
    prose,
    count_rows_by,
    words,
)
from thinfile.llm.corpus import DOC_KEY_COLUMNS, document_key
from thinfile.llm.lm_scoring import (
    LanguageModelSettings,
    language_model_scores,
    score_documents,
    train_language_model,
)
from thinfile.llm.log_bilinear import LogBilinear, Trainer
from thinfile.llm.vocabulary import BOUNDARY, FIRST_WORD, RARE, token_windows

TRAINING_DOCS = [Doc(n, prose(n, 200)) for n in range(300)]
TRAINING_DOCS += [Doc(300, "rare Rare once"), Doc(301, None)]


def tokens(text: str | None) -> list[str | None]:
    return [*words(lower(text)), None]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_docs_df(spark, TRAINING_DOCS),
        LanguageModelSettings(shortlist=36, resident=38),
    )


def test_token_windows_do_not_cross_document_boundaries():
    windows = token_windows(np.array([5, 6, 7, 8]), np.array([3, 0, 1]), history=2)
    assert windows.T.tolist() == [
        *([5, 0, 0], [6, 5, 0], [7, 6, 5], [0, 7, 6]),
        [0, 0, 0],
        *([8, 0, 0], [0, 8, 0]),
    ]


def test_network_is_normalised_and_learns_from_both_context_positions():
    contexts = np.random.default_rng(0).integers(0, 30, (2, 60_000))
    windows = np.vstack([contexts[0] % 5 * 6 + contexts[1] % 6, contexts])
    trainer = Trainer(
        LogBilinear.untrained(np.ones(30), 2, 16, seed=0), 2, 0.3, seed=[0]
    )
    trainer.learn(windows[:, 1000:])
    assert np.exp(trainer.model.log_probabilities(windows[:, :1000])).mean() > 0.8
    for context in contexts.T[:20]:
        vocab_windows = np.array([[token, *context] for token in range(30)]).T
        assert np.exp(
            trainer.model.log_probabilities(vocab_windows)
        ).sum() == pytest.approx(1, 1e-5)


def test_scores_match_per_token_reference(spark, rough_cluster, model):
    counts = Counter(token for doc in TRAINING_DOCS for token in tokens(doc.text))
    vocab = {
        word: n for n, word in enumerate(model.frequent.words.tolist()[:36], FIRST_WORD)
    }
    vocab[None] = BOUNDARY
    rare_counts = {word: count for word, count in counts.items() if word not in vocab}
    oov_count = 1 + sum(count == 1 for count in rare_counts.values())

    docs = make_docs_df(spark, [*TRAINING_DOCS[-5:], *EDGE_CASE_DOCS])
    texts_df = docs.select(*document_key(), "text").distinct()
    rows = score_documents(docs, model).join(texts_df, list(DOC_KEY_COLUMNS)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == count_rows_by(
        docs, "doc_id", "text"
    )
    assert model.tokens == counts.total()
    for row in rows:
        doc_tokens = tokens(row.text)
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        unigram_log_probs = (
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in doc_tokens
        )
        assert row.base_score == pytest.approx(sum(unigram_log_probs), rel=1e-9)
        token_ids = [
            BOUNDARY,
            BOUNDARY,
            *(vocab.get(token, RARE) for token in doc_tokens),
        ]
        log_probs = model.network.log_probabilities(
            np.array([token_ids[2:], token_ids[1:-1], token_ids[:-2]])
        )
        rare_probs = [
            rare_counts.get(t, oov_count) / (sum(rare_counts.values()) + oov_count)
            for t in doc_tokens
            if t not in vocab
        ]
        assert row.score == pytest.approx(
            log_probs.sum() / math.log(10) + np.log10(rare_probs).sum(), 1e-5
        )


def test_unseen_text_outscores_unigram_baseline_and_reversed_text(spark, model):
    text = prose(1000, 500)
    docs = make_docs_df(spark, [Doc(0, text), Doc(1, " ".join(reversed(words(text))))])
    forward, backward = score_documents(docs, model).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 1.5 * forward.score


def test_empty_training_set_yields_no_known_tokens(spark):
    untrained_model = train_language_model(
        make_docs_df(spark, []), LanguageModelSettings(rounds=1)
    )
    row = score_documents(
        make_docs_df(spark, [Doc(1, "new words")]), untrained_model
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert -2 < row.score < 0
    assert score_documents(make_docs_df(spark, []), untrained_model).isEmpty()


def test_query_excludes_held_out_documents_from_training(spark, small_data):
    scores = language_model_scores(spark, small_data).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % 7 == 2 for n in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )
