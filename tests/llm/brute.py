"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up texts with nulls, blanks, repeats, many scripts and one long text.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "it's  two\twords. ", "é é ñ 日本語 😀😀", "x" * 3000, "a b " * 2000,
             "<|endoftext|> inside <|endoftext|>", "same words here", "same words here", "\x1c odd \x85 blanks\xa0 "]


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def without_repeats(texts: list[str | None], size: int) -> list[tuple[int, int, str]]:
    """(words, removed words, kept text) of each text."""
    split = [WORD.findall(t or "") for t in texts]
    counts = Counter(w for words in split for w in windows(words, size))
    out = []
    for words in split:
        hit = {i + k for i, w in enumerate(windows(words, size)) if counts[w] > 1 for k in range(size)}
        out.append((len(words), len(hit), " ".join(w for i, w in enumerate(words) if i not in hit)))
    return out


def groups(rows: list[tuple[int | None, str | None]], size: int, percent: int) -> list[tuple[int, int | None]]:
    """(set size, smallest linked id) of each row."""
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(FOLD))
        sets.append(set(windows(words, min(size, len(words)))) if words else set())
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(len(s), least.get(find(i))) for i, s in enumerate(sets)]


def contamination(texts: list[str | None], items: list[tuple[object, str | None]], size: int):
    """(words, hit words, ids of items hit) of each text."""
    split = [(str(i), PLAIN_WORD.findall((t or "").translate(FOLD))) for i, t in items]
    out = []
    for text in texts:
        words, hit, found = PLAIN_WORD.findall((text or "").translate(FOLD)), set(), set()
        for item_id, item in split:
            length = min(size, len(item))
            wanted = set(windows(item, length)) if item else set()
            for i, w in enumerate(windows(words, length) if item else []):
                if w in wanted:
                    hit.update(range(i, i + length))
                    found.add(item_id)
        out.append((len(words), len(hit), sorted(found)))
    return out


def repetition(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated 5-word windows."""
    text = text or ""
    words = WORD.findall(text)
    counts = Counter(windows(words, 5))
    hit = {i + k for i, w in enumerate(windows(words, 5)) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def word_perplexities(rows: list[tuple[str | None, str, int]], log2_of: Callable[[int], float],
                      classes: Sequence[int]) -> list[float | None]:
    """Mean bits per word of each (text, language, half), by the words of the other half.

    ``log2_of`` gives the log2 probability of the last of four character classes in a code.
    """
    counts = {}
    for text, lang, half in rows:
        counts.setdefault((lang, half), Counter()).update(WORD.findall((text or "").translate(FOLD)))
    out = []
    for text, lang, half in rows:
        text, bits = text or "", []
        known = counts.get((lang, 1 - half), Counter())
        total, few = sum(known.values()), [sum(n == i for n in known.values()) for i in range(1, 5)]
        ratio = few[0] / max(few[0] + 2 * few[1], 1)
        cut = [0.0] + [min(max(i - (i + 1) * ratio * few[i] / max(few[i - 1], 1), 0.1), i - 0.1) for i in (1, 2, 3)]
        shapes = [0, 0, 0] + [int(classes[min(ord(c), 0xFFFF)]) for c in text]
        for word in WORD.finditer(text):
            spelled = sum(log2_of(sum(shapes[i + k] << 5 * (3 - k) for k in range(4)))
                          for i in range(word.start(), min(word.end() + 1, len(text))))
            if total:
                n = known[word.group().translate(FOLD)]
                freed = sum(cut[min(m, 3)] for m in known.values()) / total
                exact = (n - cut[min(n, 3)]) / total + freed * 2.0 ** spelled
                spelled = math.log2(exact) if exact else math.log2(freed) + spelled
            bits.append(-spelled)
        out.append(sum(bits) / len(bits) if bits else None)
    return out
