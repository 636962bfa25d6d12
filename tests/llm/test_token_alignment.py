"""Token alignment against a plain comparison of byte ranges, with counts over all texts."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment as module
from ledgerline.llm.byte_alphabet import byte_characters
from tests.llm.rows import no_documents, odd_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def expected(rows):
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    byte_of = {c: i for i, c in enumerate(byte_characters())}

    def spans(tokens):
        ends = [0]
        for _, data in tokens:
            ends.append(ends[-1] + len(data))
        return [(s, e, i) for s, e, (i, _) in zip(ends, ends[1:], tokens)]

    found, counts = [], Counter()
    for doc_id, text in rows:
        text = text or ""
        ta = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        tb = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode())
              for i in b.encode(text) for p in [b.id_to_piece(i)]]
        if not text or {b"".join(d for _, d in ta), b"".join(d for _, d in tb)} != {(" " + text).encode()}:
            found.append((doc_id, 0, 0, [], ""))
            continue
        sa, sb = spans(ta), spans(tb)
        cuts = sorted({e for _, e, _ in sa} & {e for _, e, _ in sb})
        links, groups, i, j = [], [], 0, 0
        for start, end in zip([0, *cuts], cuts):
            own = [[t for t in side if start <= t[0] and t[1] <= end] for side in (sa[i:i + end - start], sb[j:j + end - start])]
            i, j = i + len(own[0]), j + len(own[1])
            groups.append("|".join(",".join(str(t[2]) for t in side) for side in own))
            links += [(x[2], y[2]) for x in own[0] for y in own[1] if x[0] < y[1] and y[0] < x[1]]
        counts.update(set(links))
        found.append((doc_id, len(ta), len(tb), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        found[-1] += (len(groups),)
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    return sorted((str(d), na, nb, rest[0] if rest else 0, len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), digest)
                  for d, na, nb, links, digest, *rest in found)


@pytest.mark.parametrize("pairs_per_pass", [2_000, 4_000_000])
def test_alignment_of_odd_texts(spark, monkeypatch, tmp_path, pairs_per_pass):
    monkeypatch.setattr(module, "PAIRS_PER_PASS", pairs_per_pass)
    more = [(500, " " * 3_000 + "a" + "\n" * 2_000 + " b\t" + " " * 2_500, "s", "en", 1, "", "", 0), (501, "<s> x<|endoftext|>  <0x41>", "s", "en", 1, "", "", 0),
            (502, "a ▁b", "s", "en", 1, "", "", 0), (503, "it's we'll　don't\r\n\r\n x  y\x00", "s", "en", 1, "", "", 0)]
    documents = odd_documents(spark)
    documents = documents.unionAll(spark.createDataFrame(more, documents.schema))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = module.document_alignment(spark, str(tmp_path), FOLDER).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == expected([(r["doc_id"], r["text"]) for r in documents.collect()])


def test_no_documents(spark, tmp_path):
    no_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert module.document_alignment(spark, str(tmp_path), FOLDER).collect() == []
