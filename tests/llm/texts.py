"""Small random tables for the tests of the corpus operations.  All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed=3, n=60):
    """Random texts with copies, near copies, shared passages, null, empty, blank and long ones."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéñß$D") for _ in range(r.randint(1, 7))) for _ in range(300)]
    texts = []
    for k in range(n):
        t = " ".join(r.choices(words, k=r.choice([1, 4, 30, 90, 250])))
        if k % 5 == 1:
            t = texts[-1]
        if k % 7 == 2:
            t = texts[-1] + " edited"
        texts.append(t)
    texts += [None, None, "", " \n ", texts[4].upper(), "<|endoftext|> x   y\n\n z ", "日本語 🙂 x y\x1cz", " ".join(words * 30)]
    return [(7 * k % 1009, t, r.choice(["de", None]), r.choice(["s", "t", "", None]), None) for k, t in enumerate(texts)]
