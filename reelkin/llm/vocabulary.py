"""Load the vocabulary of a byte-level BPE tokenizer from its JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

DEFAULT_FILE = "byte_bpe_50k.json"


def _unicode_to_bytes() -> dict[int, int]:
    """Map U+0100 and up back to the space and non-printable bytes. Other Latin-1 bytes are stored unchanged."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(remapped_bytes, 256))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


@dataclass(frozen=True)
class Vocabulary:
    """Token ``ids``, ``merges`` in rank order, and the ids of special tokens (``specials``), which match first."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Only the driver reads the file; tasks receive the data they need by broadcast.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        _check_supported(config)
        model = config["model"]
        byte_decoder = _unicode_to_bytes()
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in merges],
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )
