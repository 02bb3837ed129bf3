"""Two tokenizers are aligned as a plain walk over their byte ends says, and links are counted over the whole corpus."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from docketlens.llm import token_alignment
from docketlens.llm.bpe import byte_alphabet
from docketlens.llm.queries import token_links

# Made-up texts: odd white space, emoji, special tokens written out, repeats, long runs of one sign, missing ones.
TEXTS = ["The quick brown fox jumps over the lazy dog.", "  two  spaces\tand a tab \n", "naïve café 😀😀 x", "<|endoftext|> </s>",
         "", None, "=" * 300 + "-" * 77, "antidisestablishmentarianism 12345678", "The quick brown fox", "The quick brown fox",
         "▁ mark", "a\u0000b", "日本語のテキスト", " "]


def _plain(texts):
    """Groups and links by comparing every end with every other."""
    folder, alphabet = os.environ["TOKENIZER_DIR"], byte_alphabet()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups = []
    for text in texts:
        groups.append([])
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in map(second.id_to_piece, b)]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        place, ends = 0, []
        for tokens in (bytes_a, bytes_b):
            place, found = 0, []
            for t in tokens:
                place += len(t)
                found.append(place)
            ends.append(found)
        start = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups[-1].append(([i for i, e in zip(a, ends[0]) if start < e <= end], [i for i, e in zip(b, ends[1]) if start < e <= end]))
            start = end
    held = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    documents = Counter(pair for links in held for pair in links)
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    rows = []
    for g, links in zip(groups, held):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        rows.append((sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(links.values()),
                     sum(n for p, n in links.items() if documents[p] == most[p[0]]),
                     sum(n * documents[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if g else ""))
    return rows


def test_links_match_a_plain_walk(spark, scratch_dir, monkeypatch):
    rng = random.Random(5)
    words = [t for t in TEXTS if t]
    texts = TEXTS + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    rows = [(None if i % 10 == 0 else i // 2, t, i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    expected = sorted(((r[0] is not None, r[0] or 0), *e) for r, e in zip(rows, _plain(texts)))
    for sent in (token_alignment.SENT_PAIRS, 50):  # with the smaller number most links are shuffled
        monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
        got = token_links(spark, scratch_dir).collect()
        assert sorted(((r[0] is not None, r[0] or 0), *r[1:]) for r in got) == expected


def test_no_documents_have_no_links(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert token_links(spark, scratch_dir).count() == 0


def test_groups_of_random_ends():
    rng = random.Random(8)
    for _ in range(500):
        last = rng.randint(1, 200)
        a, b = ([*sorted(rng.sample(range(1, last), rng.randint(0, last - 1))), last] for _ in range(2))
        cuts = []
        for i, i_end, j, j_end in token_alignment.token_groups(a, b):
            cuts += a[i:i_end] if a[i] == b[j] else [a[i_end - 1]]
        assert cuts == sorted(set(a) & set(b))

