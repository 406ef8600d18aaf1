"""Cutting texts for byte-level merge tokenizers.

Such a tokenizer first splits a text by a pattern and then merges within the
parts.  No part reaches from a character into white space behind it, so a text
can be cut there and each distinct piece be tokenized once per worker.
"""

from __future__ import annotations

import re
from itertools import chain

# Never part of a decoded text, so it can mark the cuts.
CUT = "\udfff"
# White space of at least two blanks or line breaks, and any other kind.  A cut
# inside such white space could part what the tokenizer takes together.
LONGER = [a + b for a in " \n" for b in " \n"]
OTHER = [chr(i) for i in range(0x3001) if chr(i).isspace() and chr(i) not in " \n"]
BEFORE_WHITE = re.compile(r"(?<=\S)(?=[ \n])")


def cut(text: str) -> list[str]:
    """Pieces of ``text`` whose tokens, one after another, are those of the text."""
    if text[-1:].isspace() or any(white in text for white in chain(LONGER, OTHER)):
        return BEFORE_WHITE.split(text)
    return text.replace(" ", CUT + " ").replace("\n", CUT + "\n").split(CUT)
