"""SentencePiece encoding that knows which bytes of the original text every piece came from."""

from __future__ import annotations

import hashlib
import re
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from aistrail.llm.text import WordMemory, documents, text_column, tokenizer_file

SPACE = "▁"  # how vocabularies write a space


def compiled_rules(blob: bytes) -> dict[str, str]:
    """The replacements of a model's compiled character map.

    The map is a double-array trie over UTF-8 keys, preceded by its size, then the replacements, each ended by a
    zero byte.  A unit holds its label in the low byte, a leaf flag in bit 8 and the offset of its children above.
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, replacements = np.frombuffer(blob[4 : 4 + size], "<u4").astype(np.int64), blob[4 + size :]
    labels = np.arange(1, 256)

    def children(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    rules, open_nodes = {}, [(b"", children(int(units[0])))]
    while open_nodes:
        key, base = open_nodes.pop()
        below = base ^ labels
        below = np.where(below < len(units), below, 0)
        for label in labels[(units[below] & 0x800000FF) == labels].tolist():
            unit = int(units[base ^ label])
            node = (base ^ label) ^ children(unit)
            if unit & 256:
                start = int(units[node]) & 0x7FFFFFFF
                rules[(key + bytes([label])).decode()] = replacements[start : replacements.index(b"\0", start)].decode()
            open_nodes.append((key + bytes([label]), node))
    return rules


class PieceEncoder:
    """Encodes texts with a SentencePiece model, with each piece's byte span in the source.

    The text is normalised here, keeping for every normalised byte the source byte it came from; the library
    then segments each space-led word, once per distinct word.  A vocabulary with pieces that run across a space
    is segmented text by text instead.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.processor = SentencePieceProcessor(model_proto=model)
        self.unknown = self.processor.unk_id()
        proto = ModelProto.FromString(model)
        self.form = proto.normalizer_spec
        plain = ModelProto.FromString(model)
        plain.normalizer_spec.CopyFrom(type(self.form)(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        self.segmenter = SentencePieceProcessor(model_proto=plain.SerializeToString())
        self.rules = compiled_rules(self.form.precompiled_charsmap)
        if self.rules:
            self.longest = max(map(len, self.rules))
            single = "".join(sorted({key for key in self.rules if len(key) == 1}))
            first, second = ("".join(sorted({key[i] for key in self.rules if len(key) > 1})) for i in (0, 1))
            forms = [f"[{re.escape(single)}]"] * bool(single)
            forms += [f"[{re.escape(first)}][{re.escape(second)}]"] * bool(first)
            self.may_start_rule = re.compile("|".join(forms))
        self.widths = np.array(
            [1 if self.processor.is_byte(i) else len(piece.piece.encode()) for i, piece in enumerate(proto.pieces)]
        )
        texts = [piece.piece for piece in proto.pieces]
        apart = "" if any("\n" in piece for piece in texts) else "\n"
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in texts)
        word = ".+" if crossing else f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+|\n+"
        self.word = re.compile(word, re.DOTALL)
        self.words = WordMemory(lambda words: [array("I", ids).tobytes() for ids in self.segmenter.encode(words, num_threads=1)])

    def _piece_widths(self, ids: np.ndarray, normal: str) -> np.ndarray:
        """How many normalised bytes each piece takes; pieces outside the vocabulary are as long as their text."""
        widths, unknown = self.widths[ids], ids == self.unknown
        if unknown.any():
            surfaces = (piece for word in self.word.findall(normal) for piece in self.segmenter.encode(word, out_type=str))
            widths = np.where(unknown, [len(surface.encode()) for surface in surfaces], widths)
        return widths

    def _map_characters(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text after the character map, and for each of its bytes the source byte it stands for."""
        if not self.rules:
            data = text.encode()
            return data, np.arange(len(data))
        parts, origins, done, source = [], [], 0, 0
        while match := self.may_start_rule.search(text, done):
            at = match.start()
            key = next((text[at : at + n] for n in range(self.longest, 0, -1) if text[at : at + n] in self.rules), None)
            same = text[done : at if key else at + 1].encode()
            parts.append(same)
            origins.append(source + np.arange(len(same)))
            source += len(same)
            done = at + len(key or " ")
            if key:
                parts.append(self.rules[key].encode())
                origins.append(np.full(len(parts[-1]), source))
                source += len(key.encode())
        parts.append(text[done:].encode())
        origins.append(source + np.arange(len(parts[-1])))
        return b"".join(parts), np.concatenate(origins)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text the model segments, and the source byte of each of its bytes and of its end."""
        data, origin = self._map_characters(text)
        if self.form.remove_extra_whitespaces:
            space = np.frombuffer(data, np.uint8) == 32
            kept = ~(space & np.concatenate(([True], space[:-1])))[: len(data)]
            data, origin = np.frombuffer(data, np.uint8)[kept].tobytes(), origin[kept]
            origin = origin[: len(data.rstrip(b" "))]
            data = data.rstrip(b" ")
        if not data:
            return "", np.zeros(1, np.int64)
        if self.form.add_dummy_prefix:
            data, origin = b" " + data, np.concatenate((origin[:1], origin))
        origin = np.repeat(origin, np.where(np.frombuffer(data, np.uint8) == 32, 3, 1))
        return data.decode().replace(" ", SPACE), np.append(origin, len(text.encode()))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids without begin and end, and where each piece starts and ends in the source's UTF-8 bytes."""
        normal, origin = self.normalise(text)
        ids = np.frombuffer(b"".join(self.words.results(self.word.findall(normal))), "<u4")
        widths = self._piece_widths(ids, normal)
        ends = np.cumsum(widths)
        return ids, origin[ends - widths], origin[ends]


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per document: its ids with begin and end marks, each piece's byte span, and the decoded text.

    ``starts`` and ``ends`` leave out the two marks.  A null or empty text has the two marks alone and decodes to
    an empty text.  Repeated rows give repeated results; other columns are ignored.
    """

    def setup():
        encoder = PieceEncoder(model)
        begin, end = encoder.processor.bos_id(), encoder.processor.eos_id()

        def row(text: str) -> tuple:
            ids, starts, ends = encoder.encode(text)
            ids = [begin, *ids.tolist(), end]
            return ids, starts.astype(np.int32), ends.astype(np.int32), encoder.processor.decode(ids)

        return row

    pieces = text_column(setup, "ids array<int>, starts array<int>, ends array<int>, decoded string")
    return docs.select("doc_id", pieces("text").alias("found")).select("doc_id", "found.*")


def digest_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of what ``encode_pieces`` gives, to compare encodings of whole corpora without storing them.

    ``ids_sha256`` covers the ids as little-endian 32-bit integers; ``spanned_bytes`` counts the source bytes
    that some piece covers.
    """

    def setup():
        encoder = PieceEncoder(model)
        begin, end = (np.array([i], "<u4") for i in (encoder.processor.bos_id(), encoder.processor.eos_id()))

        def row(text: str) -> tuple:
            ids, starts, ends = encoder.encode(text)
            ids = np.concatenate((begin, ids, end))
            decoded = encoder.processor.decode(ids.tolist())
            digests = [hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), decoded.encode())]
            return len(ids), *digests, int((ends - starts).sum())

        return row

    digest = text_column(setup, "n_tokens long, ids_sha256 string, decoded_sha256 string, spanned_bytes long")
    return docs.select("doc_id", digest("text").alias("found")).select("doc_id", "found.*")


def document_piece_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, to prove that a corpus survives tokenization."""
    return digest_pieces(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
