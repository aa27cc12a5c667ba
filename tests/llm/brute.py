"""Plain Python versions of the corpus operators, for comparison on small tables."""

import re
from collections import Counter, defaultdict

import xxhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def smallest_reachable(ids, links):
    """Smallest id that each one reaches over pairs of places in ``ids``."""
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        parent[root(a)] = root(b)
    least = {}
    for i, each in enumerate(ids):
        least[root(i)] = min((x for x in (least.get(root(i)), each) if x is not None), default=None)
    return [least[root(i)] for i in range(len(ids))]


def simhash(text):
    words = WORDS.findall(lowered(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_components(rows):
    """Sorted (id, fingerprint, component) of (id, text) rows."""
    prints = [simhash(text) for _, text in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = smallest_reachable([i for i, _ in rows], links)
    return [(i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, found, strict=True)]


def word_runs(words):
    """All maximal (start, end, smallest period) that hold the period at least twice."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start >= period:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end, period) for (start, end), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, end, period in runs for i in range(start + period, end)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def divergence(rows, least, top):
    """The audit's rows from (text, lang, source) rows, with exact whole numbers."""
    rows = [tuple(x or "" for x in row) for row in rows]
    letters = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    spread, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = letters.findall(lowered(text))
        spread[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    result = set()
    for lang, own in sources.items():
        kept = sorted((t for t, n in spread[lang].items() if n >= least), key=str.encode)

        def shares(found, kept=kept):
            total = sum(found[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (found[t] + 5) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in own), Counter()))
        each = {s: shares(counts[lang, s]) for s in own}
        for s in own:
            pairs = [(sum(abs(each[s][t] - each[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(each[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and each[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    result.add((lang, s, part, item, value, rank))
    return result
