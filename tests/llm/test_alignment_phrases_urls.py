"""Token alignment, collocations and address rules against plain versions of the same definitions."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from corpus_rows import made_up_texts, table
from odlens.llm import alignment, collocations, url_filters
from odlens.llm.jobs import tokenizer_file


@pytest.fixture(scope="module")
def pair():
    return alignment.TokenPair(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def ends_of(pieces):
    return list(np.cumsum([len(p) for p in pieces]))


def alignment_by_definition(pair, text):
    """Ids of both tokenizers over the uncut text, groups as written, and links."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    a = pair.a.tokenizer.encode(" " + text, add_special_tokens=False)
    b = pair.b.encode(text)
    bytes_a = [bytes(letters[c] for c in t) for t in a.tokens]
    bytes_b = [pair.bytes_b[i] for i in b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return 0, 0, [], []
    ends_a, ends_b = ends_of(bytes_a), ends_of(bytes_b)
    groups, links, at_a, at_b = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(f"{','.join(map(str, a.ids[at_a:to_a]))}|{','.join(map(str, b[at_b:to_b]))}")
        links.append((a.ids[to_a - 1], b[to_b - 1]))
        at_a, at_b = to_a, to_b
    return len(a.ids), len(b), groups, links


ODD_TEXTS = ["a;\r\n b", "tab\tand  two blanks ", "\n\n", " ", "▁ is no blank", "<s> [INST] </s>", "日本語 テスト", "x\r\r y\r", "é ﬁ ½"]


@pytest.mark.parametrize("chunk_bytes", [700, 1 << 18])
def test_alignment_equals_its_definition(spark, pair, chunk_bytes):
    rows = [(i, t if t is None else t[:4000]) for i, t in made_up_texts()] + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = alignment.token_alignment(table(spark, rows), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), chunk_bytes)
    plain = [(i, *alignment_by_definition(pair, t or "")) for i, t in rows]
    counts = Counter(link for *_, links in plain for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = Counter((i, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, n_a, n_b, groups, links in plain)
    assert Counter(map(tuple, got.collect())) == want


def test_fragments_join_alike_in_any_order(pair):
    text = " größere Dinge; andthensomelongword\r\n日本 x"
    size = len(text.encode())
    whole = pair.fragments([text])[0]
    random = np.random.default_rng(1)
    for _ in range(30):  # ranges end within words and characters
        cuts = [0, *sorted(random.integers(0, size + 1, 4).tolist()), size]
        parts = pair.fragments([text] * 5, list(zip(cuts, cuts[1:])))
        assert reduce(alignment.joined, parts) == whole
        assert alignment.joined(parts[0], alignment.joined(alignment.joined(parts[1], parts[2]), alignment.joined(*parts[3:]))) == whole
    assert alignment.joined(alignment.Fragment(), whole) == whole == alignment.joined(whole, alignment.Fragment())


def collocations_by_definition(rows, least, top):
    found, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        several = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in several.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i:i + k]]}
        ranked = []
        for p, a in several.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("phrases_per_trie", [7, 1_000_000])
def test_collocations_equal_their_definition(spark, phrases_per_trie):
    odd = ["Up  and\tup and up and . up", "a\x01b a\x01b a\x01b", "é, è; é è é è", "one \n two one \n two one two"]
    docs = table(spark, made_up_texts() + [(300 + i, t) for i, t in enumerate(odd * 6)])
    got = collocations.collocations(docs, least=3, top=60, phrases_per_trie=phrases_per_trie)
    assert sorted(map(tuple, got.collect())) == collocations_by_definition([(r.lang, r.text) for r in docs.collect()], 3, 60)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(table(spark, [(1, None), (2, "")])).count() == 0
    assert collocations.collocations(table(spark).limit(0)).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("Shop.Example.net", "", "block"), ("b.org", "/", "allow"), ("b.org", "/", "block"), (None, "/", "block"), ("example.net", "/es", "allow")]


def verdict_by_definition(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = host.lower()
    fits = [(len(h) + len(p), len(h), v == "block", h.lower() + p) for h, p, v in RULES
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    rule = max(fits, default=(0, 0, False, None))
    return host, path, rule[3], "block" if rule[2] else "allow"


def test_address_rules_equal_their_definition(spark):
    hosts = ["com", "example.com", "WWW.example.com", "notexample.com", "a.shop.example.net", "x.b.org", "b.org:80", "example.com.", "", "." * 50, "y.example.net"]
    paths = ["", "/", "/en/", "/en/a?x=/es/", "/es/1#b", "/english", "/es", "?q", "/en/://com/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no address", "://", "com/", "x://" + "a." * 3000 + "com/"]
    urls += [f"https://h{i}.example.{end}/{p}/{i}" for i in range(2000) for end, p in (("com", "en"), ("net", "fr"))]
    pages = spark.createDataFrame([(u, "clash") for u in urls + urls[:9]], "url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_filters.judged_addresses(pages, rules).select("url", "host", "judged.*").collect()
    assert Counter((r[0], *r[2:]) for r in got) == Counter((u, *verdict_by_definition(u)) for u in urls + urls[:9])
    assert {r[1] for r in got} == {"clash"}
    none = url_filters.judged_addresses(pages, rules.limit(0)).select("judged.*").distinct()
    assert {(r.rule, r.verdict) for r in none.collect()} == {(None, "allow")}


def test_filter_cascade_is_exact(spark):
    keys = spark.range(60_000).selectExpr("cast(id AS string) AS key", "id % 7 = 0 AS wanted")
    cascade = url_filters.FilterCascade(keys.where("wanted").select("key"), keys.select("key"))
    assert len(cascade.levels) > 2  # the first filter alone errs
    assert keys.where(cascade.holds(keys["key"]) != keys["wanted"]).count() == 0
