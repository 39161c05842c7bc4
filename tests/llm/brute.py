"""Plain versions of the corpus operators, for small inputs."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def component_ids(ids, links):
    """The smallest id that each id reaches."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in parent}


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_groups(docs):
    """docs: (doc_id, text) -> {doc_id: (fingerprint, component_id)}."""
    fps = {i: fingerprint(t) for i, t in docs}
    first = {}
    for i in sorted(fps):
        first.setdefault(fps[i], i)
    values = np.array(sorted(first), np.uint64)
    links = []
    for v in values:
        links += [(first[int(v)], first[int(o)]) for o in values[np.bitwise_count(values ^ v) <= 3]]
    groups = component_ids(first.values(), links)
    return {i: (f"{f:016x}", groups[first[f]]) for i, f in fps.items()}


def vector_links(rows, least=0.9):
    """rows: (vec_id, vector) -> {vec_id: (n_links, component_id)}."""
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = list(good)
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k] if len(good[a]) == len(good[b]) and unit[a] @ unit[b] >= least]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    groups = component_ids([i for i, _ in rows], links)
    return {i: (count[i], groups[i]) for i, _ in rows}


def usable(rows):
    """rows: (vec_id, vector, ...), without those that hold no finite vector."""
    return [r for r in rows if r[1] and None not in r[1] and np.isfinite(np.array(r[1], float)).all()]


def nearest(rows, asked, most):
    """rows: (vec_id, vector) -> {vec_id: the ids with the largest inner products}."""
    good = {i: np.array(v, float) for i, v in usable(rows) if any(v)}
    return {q: sorted((i for i in good if i != q and len(good[i]) == len(good[q])),
                      key=lambda i: (-(good[i] * good[q]).sum(), i))[:most] for q in asked if q in good}


def hard_negatives(rows, anchors, percent=80, scale=256, most=5):
    """rows: (vec_id, vector, label) -> {(anchor, positive, rank, negative, score, score)}."""
    good = {i: ([int(np.floor(scale * float(x))) for x in v], label) for i, v, label in usable(rows) if label is not None}
    out = set()
    for a in set(anchors) & set(good):
        scores = {i: sum(x * y for x, y in zip(v, good[a][0])) for i, (v, _) in good.items() if len(v) == len(good[a][0])}
        ranked = sorted((i for i in scores if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if good[i][1] == good[a][1]][:most]:
            inside = [i for i in ranked if good[i][1] != good[a][1] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(inside[:most], 1)}
    return out


def repeats(docs, window=20):
    """docs: (doc_id, text) -> {doc_id: (n_words, n_removed, kept words)}."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            if run in seen:
                gone[at:at + window] = [True] * window
            seen.add(run)
        out[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    return out


def leaks(docs, items, n=5, least=0.8):
    """{(doc_id, item_id): containment}."""
    def grams(text):
        words = ["".join(c for c in w.lower() if c.isalnum()) for w in WORD.findall(text or "")]
        words = [w for w in words if w]
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    docs = [(i, grams(t)) for i, t in docs]
    return {(d, i): len(g & own) / len(g) for i, t in items if (g := grams(t)) for d, own in docs if len(g & own) >= least * len(g) - 1e-9}


def trie(convs):
    """convs: {conv_id: [(role, text), ...]} -> a row for each distinct
    sequence of first turns, as the operator returns it."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(convs):
        turns = tuple(convs[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                below[turns[:d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(below[n]), leaves[n], saved[n],
             sha(",".join(map(str, ends.get(n, []))))) for n, m in members.items()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()
