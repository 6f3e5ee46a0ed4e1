"""Slow, plain versions of the text operators' results, for small tables.

Each takes a list of dicts (the documents) and returns {doc_id: result}.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def spaced_words(text):
    return SPACED.findall(text or "")


def plain_words(text):
    return PLAIN.findall((text or "").translate(LOWER))


def targets(sizes: dict, limit: float = 3.0) -> dict:
    """Shares by weights 1, 2, 3, .. over sorted sources, capped and shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        open_ = [s for s in names if s not in full]
        left = total - sum(limit * sizes[s] for s in full)
        level = left / sum(weight[s] for s in open_) if open_ else 0
        above = {s for s in open_ if level * weight[s] > limit * sizes[s] + 1e-9}
        if not above:
            return {s: limit * sizes[s] if s in full else level * weight[s] for s in names}
        full |= above


def repeated_lines(docs, min_length=40, min_documents=5):
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    for d in docs:
        for line in (d["text"] or "").split("\n"):
            if len(key(line)) >= min_length:
                holders[key(line)].add(d["doc_id"])
    out = {}
    for d in docs:
        lines = (d["text"] or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_documents
                or max(holders[key(x)]) == d["doc_id"]]
        out[d["doc_id"]] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def contamination(docs, items, length=13):
    windows = defaultdict(set)
    for item in items:
        words = plain_words(item["text"])
        n = min(length, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(item["item_id"])
    lengths = {len(w) for w in windows}
    out = {}
    for d in docs:
        words, hit, found = plain_words(d["text"]), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out[d["doc_id"]] = (len(words), len(hit), len(found),
                            sha(",".join(sorted(map(str, found)))),
                            bool(hit) and 20 * len(hit) >= len(words))
    return out


def license_places(docs):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2",
               "cc-by-nc": "cc by nc"}
    out = {}
    for d in docs:
        words = plain_words(d["text"])
        places = [(i, label) for label, p in phrases.items() for i in range(len(words))
                  if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        out[d["doc_id"]] = (len(words), len(places), min(starts, default=None),
                            max(starts, default=None), ",".join(sorted({x for _, x in places})))
    return out


def repeated_passages(docs, length=50):
    first = {}
    for d in docs:
        words = spaced_words(d["text"])
        for i in range(len(words) - length + 1):
            w = tuple(words[i:i + length])
            first[w] = min(first.get(w, d["doc_id"]), d["doc_id"])
    out = {}
    for d in docs:
        words, gone = spaced_words(d["text"]), set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < d["doc_id"]:
                gone.update(range(i, i + length))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[d["doc_id"]] = (len(words), len(gone), sha(kept))
    return out


def exact_groups(docs):
    groups = defaultdict(list)
    texts = {d["doc_id"]: re.sub(r"[\x20\x09-\x0D]+", " ", d["text"] or "") for d in docs}
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    return {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, sha(t))
            for i, t in texts.items()}


def near_groups(docs, length=5, percent=75):
    sets = {}
    for d in docs:
        words = (d["text"] or "").translate(LOWER)
        words = SPACED.findall(words)
        n = min(length, len(words))
        sets[d["doc_id"]] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    holders, parent = defaultdict(list), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, both in shared.items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


PII = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def personal_spans(docs):
    out = {}
    for d in docs:
        spans = []
        for order, (kind, pattern) in enumerate(PII.items()):
            for m in re.finditer(pattern, d["text"] or ""):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                        or kind == "phone" and 10 <= len(digits) <= 15):
                    spans.append((m.start(), order, m.end(), kind))
        spans.sort()
        count = Counter(s[3] for s in spans)
        out[d["doc_id"]] = (*(count[k] for k in PII),
                            sha(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)))
    return out


def source_divergence(docs, least=10, top=10):
    """Rows of every (lang, source): other sources, and the terms it uses more than its lang."""
    held, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for d in docs:
        terms = LETTERS.findall((d["text"] or "").translate(LOWER))
        held[d["lang"] or ""].update(set(terms))
        counts[d["lang"] or "", d["source"] or ""].update(terms)

    def shares(count, kept):
        total = sum(count[t] for t in kept)
        return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        p = {s: shares(c, kept) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()), kept)
        for s in own:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode())
                     for o in own if o != s]
            terms = [(-gap(p[s][t], q[t]), t.encode()) for t in kept
                     if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(found, 1)}
    return out


def best_documents(docs, items, size=10):
    """(item_id, rank, doc_id, score) with every document scored for every item."""
    times = {d["doc_id"]: Counter(plain_words(d["text"])) for d in docs}
    times = {d: c for d, c in times.items() if c}
    total, holders, out = sum(c.total() for c in times.values()), Counter(), set()
    for c in times.values():
        holders.update(c.keys())
    for item in items:
        terms, found = Counter(plain_words(item["text"])), []
        for d, c in times.items():
            m = 100 - 75 + 75 * c.total() * len(times) // total
            found.append((-sum(
                n * math.floor(1000 * math.log((2 * len(times) + 2) / (2 * holders[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, n in terms.items() if t in c), d))
        out |= {(item["item_id"], rank, d, -s)
                for rank, (s, d) in enumerate(sorted(f for f in found if f[0])[:size], 1)}
    return out
