"""Token files, piece encoding, archives and main text: round trips and references."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from cuadre.llm import main_text, piece_dropout, token_files, warc
from cuadre.llm.dom import block_text, parse


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([5, 255, 256, 40000, 70000, 1 << 25], 3000).astype(np.uint32)
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert [token_files.token_at(levels, i) for i in range(len(ids))] == ids.tolist()
    assert len(token_files.unpack(token_files.pack(ids[:0]))) == 0


def test_token_files_equal_the_tokenizer(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts with the tokenizer's end mark.
    marked = ["one <|endoftext|> two<|endoftext|>", "<|endoftext|>", "almost <|endoftext| >"]
    documents = documents.select("doc_id", "text").union(
        spark.createDataFrame(list(enumerate(marked, 20)), "doc_id long, text string"))
    assert 50256 in tokenizer.encode(marked[0], add_special_tokens=False).ids
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    want, start = [], 0
    for r in rows:
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    got = token_files.read_token_files(token_files.write_token_files(documents, path))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want


def test_pieces_without_dropout_equal_the_model():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        proto = f.read()
    texts = ["Hello there,  world\n\nnew line", "", "  ", "naïve 漢字 😀\tend", "ab" * 400, "the-quick (brown) fox!"]
    variants = np.zeros(len(texts), np.int64)
    plain = piece_dropout.PieceModel(proto, 0.0, 0)
    ids, sizes = plain.encode(texts, variants)
    assert np.split(ids, np.cumsum(sizes)[:-1])[0].tolist() == sentencepiece.SentencePieceProcessor(
        model_file=path).encode(texts[0])
    assert ids.tolist() == sum(sentencepiece.SentencePieceProcessor(model_file=path).encode(texts), [])
    dropped = piece_dropout.PieceModel(proto, 0.3, 1)
    texts.append("a literal ▁ sign")
    other, more = dropped.encode(texts, np.arange(len(texts)))
    assert [dropped.decode(p) for p in np.split(other, np.cumsum(more)[:-1])] == texts
    assert more[:-1].sum() > sizes.sum()


def test_each_occurrence_of_a_word_is_cut_on_its_own():
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto = f.read()
    model = piece_dropout.PieceModel(proto, 0.1, 0)
    words, long = 3000, "somethingcompletely" * 3
    texts = [" ".join(["something"] * words), " ".join([long] * 20), "something else"]
    ids, sizes = model.encode(texts, np.array([5, 6, 7]))
    one, other, _ = np.split(ids, np.cumsum(sizes)[:-1])

    def cuts(ids):
        starts = [i for i, x in enumerate(ids) if model.text[x].startswith(b" ")]
        return [tuple(ids[a:b].tolist()) for a, b in zip(starts, [*starts[1:], len(ids)])]

    plain = piece_dropout.PieceModel(proto, 0.0, 0).encode(["something"], np.array([0]))[0]
    assert len(cuts(one)) == words and len(set(cuts(one))) > 10 and len(set(cuts(other))) > 10
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    drawn = [tuple(library.encode("something", enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(words)]
    for cut in (tuple(plain.tolist()), *set(drawn)):
        assert abs(cuts(one).count(cut) - drawn.count(cut)) / words < 0.06
    assert (model.encode(texts[:1], np.array([5]))[0] == one).all()
    # A short unit is cut like a long one with the same draws.
    key, symbols = np.arange(200, dtype=np.uint64), model.char[np.frombuffer(" something".encode("utf-32-le"), np.uint32)]
    skips = np.cumsum([model.skips(key, i) + 1 for i in range(30)], axis=0).T - 1
    pieces, count, _ = model.segment_many(np.tile(symbols, (200, 1)), skips)
    assert [p[:n].tolist() for p, n in zip(pieces, count)] == [model.segment_long(symbols, key[i:i + 1]) for i in range(200)]


def test_archives_with_magic_inside_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SLICE_BYTES", 700)
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "u", "same"), (2, "u\nv", "same"), (3, None, None), (4, "u", fake * 9), (5, "u", "é" * 800), (6, "", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        refers = {1: 2, 3: 6}.get(page_id)
        assert got.pop(page_id) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                    "revisit" if refers else "response", refers)
    assert not got


def test_main_text_of_an_unseen_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body>
      <nav class="menu"><ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li></ul></nav>
      <div class="cookie-notice"><p>We use cookies on this site.</p></div>
      <article><h1>A title</h1><p>First &amp; longest paragraph of the article,
      with several words, and a full stop.</p><p>Second paragraph, also with <b>enough</b> words to count.</p></article>
      <section id="comments"><div class="comment"><p>Nice text, thanks for it.</p></div></section>
      <footer>&copy; 2024 Somebody</footer><script>var x = "<p>no</p>";</script></body></html>"""
    got = main_text.main_texts(main_text.trained(), [page, None, "", "<p"])
    assert got[0] == ("A title\n\nFirst & longest paragraph of the article, with several words, and a full stop.\n\n"
                      "Second paragraph, also with enough words to count.")
    assert got[1] == got[2] == ""


@pytest.mark.parametrize("page, want", [
    ("<html><head><title>T</title><meta charset=utf-8><body><p>One</p><p>Two</p>", ["One", "Two"]),
    ("<head><style>p{}</style><script>1</script><p>One<p>Two", ["One", "Two"]),
    ("<head><title>T</title></head><body><p>One</p></body>", ["One"]),
    ("<head><title>T<body><p>One</p></body>", ["One"]),
    ("<body><div><button>Menu</div><p>One</p>", ["One"]),
    ("<body><button>Menu<p>One</p><p>Two</p></body>", ["One", "Two"]),
    ("<body><button>A<button>B</button><p>One</p></body>", ["One"]),
    ("<body><button><div>Menu</div></button><p>One</p></body>", ["One"]),
    ("<body><div><object data=x><p>Instead</p></div><p>One</p>", ["One"]),
    ("<body><noscript><img src=x><p>One</p></body>", ["One"]),
    ("<body><object><object>A</object>B</object><p>One</p>", ["One"]),
])
def test_text_after_unclosed_elements(page, want):
    texts = [block_text(run) for node in parse(page) for run in node.runs if isinstance(run, list)]
    assert [t for t in texts if t] == want
