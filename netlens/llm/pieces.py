"""Parts of a long text that can be encoded one after another."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Characters from which on a text is cut.
PIECE = 1 << 17

# A space or line end after a character that isn't white space.
_CUT = re.compile(r"(?<=\S)[ \n]")


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in parts of `size` characters or somewhat more.

    Byte-level splitting always starts a new match at white space that follows
    another character, so the tokens of the parts are those of the text. A
    text that holds no such place is one part.
    """
    at = 0
    while len(text) - at > size and (found := _CUT.search(text, at + size)):
        yield text[at : found.start()]
        at = found.start()
    yield text[at:]
