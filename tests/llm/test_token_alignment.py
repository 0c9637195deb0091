"""Token alignment against a plain search over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np

from railyard.llm import token_alignment
from railyard.llm.token_alignment import align_tokens, aligned_blocks, pair_counts

DOCS = "doc_id long, text string, block long, pair string, n_a string"
TEXTS = ["Two words", "Two words", "two  words \n and a line\nnext\tone, it's <|endoftext|> <s>", None, "", " ", "\n\n a\n",
         "naïve 漢字 😀 x 　 y", "a▁b changed by one tokenizer", "\x00 odd \x1c signs \x85 z", "x" * 3000,
         "don't stop. Two words, two lines.\n" * 300, " lead and trail  ", "one space at the end ", "line\n "]


def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def plain(texts: list[str | None]) -> tuple[list[tuple], Counter, Counter]:
    """Whole texts encoded at once, and every pair of tokens compared by its bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_level_bytes()
    found, documents, links = [], Counter(), Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            found.append((0, 0, [], []))
            continue
        at_a, at_b = spans(parts_a), spans(parts_b)
        pairs, first = [], 0
        for i, (start, end) in enumerate(at_a):
            while at_b[first][1] <= start:
                first += 1
            pairs += [(ids_a[i], ids_b[j]) for j in range(first, min(len(at_b), first + end - start)) if at_b[j][0] < end]
        groups, last = [], 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            inside = [",".join(str(i) for i, (s, e) in zip(ids, at) if last <= s and e <= cut)
                      for ids, at in ((ids_a, at_a), (ids_b, at_b))]
            groups.append("|".join(inside))
            last = cut
        found.append((len(ids_a), len(ids_b), groups, pairs))
        documents.update(set(pairs))
        links.update(pairs)
    return found, documents, links


def test_equals_a_plain_search(spark):
    texts = TEXTS + ["the same short text"] * 5000  # enough for a full bitmap in each of two blocks
    docs = spark.createDataFrame([(i, t, 1, "x", None) for i, t in enumerate(texts)], DOCS).coalesce(2)
    found, documents, links = plain(texts)
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    want = {i: (n_a, n_b, len(groups), len(pairs), sum(documents[p] == best[p[0]] for p in pairs),
                sum(documents[p] for p in pairs), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (n_a, n_b, groups, pairs) in enumerate(found)}
    assert {r[0]: tuple(r[1:]) for r in align_tokens(docs, *files()).collect()} == want
    assert want[8][0] == 0 and want[9][0] > 0
    counts = pair_counts(aligned_blocks(docs, *files())).collect()
    assert {(r.a_id, r.b_id): (r.documents, r.links) for r in counts} == {p: (documents[p], links[p]) for p in documents}


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], DOCS), *files()).collect() == []
