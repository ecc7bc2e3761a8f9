"""Plain, slow versions of the corpus operators, to compare with."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {code: code + 32 for code in range(65, 91)}


def fold(text):
    return (text or "").translate(_LOWER)


def hexed(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def quality_counts(text):
    """word_chars, n_symbols, n_dup_lines, n_repeat_words, n_words, base_failed."""
    text = text or ""
    words = SPACED.findall(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            repeated += line in seen
            seen.add(line)
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": repeated,
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 10 or 100 * len(covered) > 20 * len(words),
    }


def phrase_places(text, phrases):
    """First words of all places where a phrase stands, with its label."""
    words = ALPHANUMERIC.findall(fold(text))
    found = []
    for phrase, label in phrases.items():
        wanted = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    return len(words), sorted(found)


def without_repeated(sequences, size):
    """For each sequence, a list saying which items no repeated window of ``size`` covers."""
    places = Counter(tuple(x[i : i + size]) if isinstance(x, list) else x[i : i + size] for x in sequences for i in range(len(x) - size + 1))
    kept = []
    for x in sequences:
        stays = [True] * len(x)
        until = 0
        for i in range(len(x) - size + 1):
            window = tuple(x[i : i + size]) if isinstance(x, list) else x[i : i + size]
            if places[window] > 1:
                for k in range(max(i, until), i + size):
                    stays[k] = False
                until = i + size
        kept.append(stays)
    return kept


def leaks(text, items, size=10):
    """Number of words, of covered words, and the sorted ids of the items found."""
    words = ALPHANUMERIC.findall(fold(text))
    places = defaultdict(list)
    for length in {size, *range(1, size)}:
        for i in range(len(words) - length + 1):
            places[tuple(words[i : i + length])].append(i)
    covered, found = set(), set()
    for item_id, item in items:
        wanted = ALPHANUMERIC.findall(fold(item))
        length = min(size, len(wanted))
        for i in range(len(wanted) - length + 1) if length else ():
            for at in places.get(tuple(wanted[i : i + length]), ()):
                covered.update(range(at, at + length))
                found.add(str(item_id))
    return len(words), len(covered), sorted(found)


def known_secrets(text):
    """``(start, kind, end)`` of secrets with a known shape, kinds numbered as listed."""
    text = text or ""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def shingles(text, size):
    words = SPACED.findall(fold(text))
    if len(words) < size:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def components(rows, size, percent):
    """For each ``(id, text)`` the size of its set and the smallest id it is linked to."""
    sets = {doc: shingles(text, size) for doc, text in rows}
    places = defaultdict(set)
    for doc, own in sets.items():
        for shingle in own:
            places[shingle].add(doc)
    head = {doc: doc for doc in sets}

    def find(doc):
        while head[doc] != doc:
            doc = head[doc]
        return doc

    for doc, own in sets.items():
        common = Counter(other for shingle in own for other in places[shingle] if other < doc)
        for other, shared in common.items():
            if 100 * shared >= percent * (len(own) + len(sets[other]) - shared):
                a, b = sorted((find(doc), find(other)))
                head[b] = a
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}


def trie(conversations):
    """Every distinct beginning of ``(id, [(role, text), ...])``, with the figures of its node."""
    members, below, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns)))
    for turns in members:
        if turns:
            below[turns[:-1]].append(turns)
    for turns in sorted(members, key=len, reverse=True):
        words = len(SPACED.findall(turns[-1][1])) if turns else 0
        saved[turns] = (len(members[turns]) - 1) * words + sum(saved[x] for x in below[turns])
        leaves[turns] = sum(leaves[x] for x in below[turns]) or 1
    least = {turns: min(conv for conv, _ in own) for turns, own in members.items()}
    return Counter(
        (
            least[turns],
            len(turns),
            least[turns[:-1]] if turns else None,
            len(own),
            len(below[turns]),
            leaves[turns],
            saved[turns],
            hexed(",".join(str(conv) for conv, size in sorted(own) if size == len(turns))),
        )
        for turns, own in members.items()
    )


def merkle_proofs(rows, received, fan=16):
    """For each ``(id, source, ...)`` row: leaf, root of its source, root, hash of the proof, root of the received row."""

    def leaf(row):
        return hexed("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))

    def levels(hashes):
        found = [hashes]
        while len(found[-1]) > 1:
            found.append([hexed("".join(found[-1][i : i + fan])) for i in range(0, len(found[-1]), fan)])
        return found

    def beside(tree, at):
        for level in tree[:-1]:
            first = at // fan * fan
            yield level[first:at], level[at + 1 : first + fan]
            at //= fan

    sources = defaultdict(list)
    for row, copy in sorted(zip(rows, received, strict=True), key=lambda x: (x[0][0] is not None, x[0][0] or 0, leaf(x[0]))):
        sources[row[1]].append((row, copy))
    order = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = [levels([leaf(row) for row, _ in sources[x]]) for x in order]
    top = levels([tree[-1][0] for tree in trees])
    found = []
    for place, (source, tree) in enumerate(zip(order, trees, strict=True)):
        for at, (row, copy) in enumerate(sources[source]):
            way, folded = [*beside(tree, at), *beside(top, place)], leaf(copy)
            for before, after in way:
                folded = hexed("".join([*before, folded, *after]))
            proof = hexed("".join(x for before, after in way for x in before + after))
            found.append((row[0], tree[0][at], tree[-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return Counter(found)
