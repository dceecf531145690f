"""Labelled examples of unusual ways to write personal data, and of text that resembles it.

Every example is made up by rule from a fixed seed: no address or number belongs to
anyone, and the examples are the same for every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

#: Words that often stand before each kind of personal data, and before other numbers.
LEADS = {
    "email": ["mail", "e-mail:", "write to", "contact", "mailto"],
    "ip": ["server", "host", "ip", "address", "ip address"],
    "card": ["card", "visa", "card number", "credit card:"],
    "phone": ["call", "phone", "tel.", "telephone:", "fax", "mobile"],
    "": ["order", "invoice", "isbn", "total", "on", "version", "item", "no.", "since", "from"],
}


def check_digit(digits: str) -> str:
    """The digit that completes a payment card number under the Luhn test."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def labelled_texts(count: int, seed: int = 7) -> Iterator[tuple[str, tuple[str, int, int] | None]]:
    """``count`` short texts, each with the span of the personal data in it, or None."""
    rng = Random(seed)

    def digits(least: int, most: int | None = None) -> str:
        return "".join(rng.choices("0123456789", k=rng.randint(least, most or least)))

    def word() -> str:
        return "".join(rng.choices("abcdefghilmnoprstuvwz", k=rng.randint(2, 9)))

    def site(dot: str) -> str:
        return word() + dot + rng.choice(["com", "org", "net", "de", "fr", "es", "eu", "io"])

    def card(mark: str, right: bool = True) -> str:
        number = "4" + digits(14)
        last = int(check_digit(number))
        number += str(last if right else (last + rng.randint(1, 9)) % 10)
        return mark.join(number[k : k + 4] for k in range(0, 16, 4))

    def parts(mark: str, least: int, most: int) -> str:
        return mark.join(str(rng.randint(least, most)) for _ in range(4))

    def phone() -> str:
        a, b, c = str(rng.randint(2, 9)) + digits(2), digits(3), digits(4)
        return rng.choice([f"({a}) {b}-{c}", f"({a}) {b} {c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{rng.randint(30, 49)} {a} {b}{c}", f"0{a}/{b}{c}"])

    def email() -> str:
        if rng.random() < 0.2:
            return word() + " @ " + site(".")
        bracketed = rng.choice(["(at)", " (at) ", "[at]", " [at] "]), rng.choice([".", "(dot)", " (dot) ", "[dot]", " [dot] "])
        at, dot = rng.choice([bracketed, (" at ", " dot ")])
        return rng.choice([word(), f"{word()}.{word()}"]) + at + site(dot)

    personal = {
        "email": email,
        "ip": lambda: parts(rng.choice(["[.]", "(.)", " . ", "[dot]", "(dot)", " dot "]), 0, 255),
        "card": lambda: card(rng.choice([".", "/", "  ", " - "])),
        "phone": phone,
    }
    date = lambda: f"{rng.randint(1900, 2099)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"
    others = [
        lambda: f"{date()} {rng.randint(10, 23)}.{rng.randint(10, 59)}",
        lambda: f"{date()} - {date()}",
        lambda: f"{rng.randint(10, 28)}/{rng.randint(10, 12)}/{rng.randint(1900, 2099)}",
        lambda: f"{rng.randint(1900, 2099)}-{rng.randint(1900, 2099)}",
        lambda: rng.choice(". ").join([str(rng.randint(1, 999)), *(digits(3) for _ in range(rng.randint(2, 4)))]),
        lambda: f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}",
        lambda: digits(7, 20),
        lambda: f"{digits(4)}-{digits(4)}-{digits(2, 6)}",
        lambda: " ".join(digits(1, 3) for _ in range(rng.randint(5, 9))),
        lambda: ".".join(digits(1, 2) for _ in range(rng.randint(5, 7))),
        lambda: card(rng.choice([".", "/", "  ", " - ", " ", "-"]), right=False),
        lambda: parts(rng.choice(["[.]", " . ", "."]), 256, 999),
        lambda: f"{word()} at {site('.')}",
        lambda: f"{word()} at {word()}",
        lambda: f"{word()} @ {word()}",
    ]
    for _ in range(count):
        kind = rng.choice([*personal, *[""] * 4])
        content = personal[kind]() if kind else rng.choice(others)()
        # any text may follow any word
        lead = rng.choice(LEADS[kind if rng.random() < 0.8 else rng.choice([*LEADS])]) if rng.random() < 0.6 else word()
        before = f"{word()} {word()} {lead} "
        yield before + content + rng.choice([" ", ". ", ", ", "; "]) + word(), (kind, len(before), len(before) + len(content)) if kind else None
