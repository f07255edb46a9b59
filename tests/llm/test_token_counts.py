import sentencepiece
from rollkeep.llm.token_counts import count_tokens
from samples import tokenizer


def test_counts_equal_encoding_the_whole_text(docs, rows):
    path = tokenizer("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in count_tokens(docs, path, limit=40).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        n = len(pieces.encode(text or ""))
        assert (got[doc_id].n_bytes, got[doc_id].n_tokens, got[doc_id].over_limit) == (
            len((text or "").encode()), n, n > 40), repr(text)


def test_empty_table(no_docs):
    assert count_tokens(no_docs, tokenizer("piece_bpe_32k.model")).collect() == []
