import random

import tokenizers
from rollkeep.llm.byte_bpe import BytePairCodec, round_trip
from samples import tokenizer


def test_ids_and_decoded_text_equal_the_library(docs, rows):
    path = tokenizer("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    got = {r.doc_id: r for r in round_trip(docs, path).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[doc_id].ids) == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)
        assert got[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_random_characters():
    path = tokenizer("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        bpe = BytePairCodec(f.read())
    rng = random.Random(5)
    ranges = [(0, 0x7F), (0x80, 0x2FF), (0x300, 0x36F), (0x400, 0x4FF), (0x2000, 0x206F), (0x4E00, 0x4FFF), (0x1F300, 0x1F64F)]
    for _ in range(800):
        text = "".join(chr(rng.randint(*rng.choice(ranges))) for _ in range(rng.randint(1, 40)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)
        assert bpe.decode(bpe.encode(text)) == text


def test_pre_tokens_of_many_bytes():
    path = tokenizer("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        bpe = BytePairCodec(f.read())
    rng = random.Random(6)
    for length in (16382, 16383, 16384, 16385, 40_000):
        text = "".join(rng.choice("etaoinshr") for _ in range(length))
        assert bpe.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)


def test_texts_are_encoded_once(docs, capsys):
    round_trip(docs, tokenizer("byte_bpe_50k.json")).explain()
    plan = capsys.readouterr().out
    calls = next(line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert plan.count("ArrowEvalPython") == 1 and calls.count("(text#") == 1


def test_empty_table(no_docs):
    assert round_trip(no_docs, tokenizer("byte_bpe_50k.json")).collect() == []
