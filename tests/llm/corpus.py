"""Synthetic texts and shared helpers for the corpus tests."""

import hashlib
import random
import re

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "\n\n  indented, with\r\nline ends \n",
    "ÉCOLE no break space\u0085next \x1c \x00 nul",
    "日本語のテキスト 👩‍👩‍👧 é \U0010ffff",
    "specials <|endoftext|> <s> </s> <unk> a\n\n <|endoftext|>b   <|endoftext|> ▁▁x",
    "it's they'll !'s ''s 12345 67",
]


def split_words(text):
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(n_words, seed, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
