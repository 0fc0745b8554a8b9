"""SentencePiece encoding and decoding of a corpus. The model is compiled once and serialised in the task closure."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tablewright.llm.piece_model import PieceModel
from tablewright.llm.piece_transducer import PieceTransducer
from tablewright.llm.ragged import Ragged, lengths_to_offsets
from tablewright.llm.texts import annotate

CHUNK_BYTES = 2**21


def load_piece_transducer(model_path: str) -> PieceTransducer:
    """Build a transducer from a SentencePiece ``.model`` file. Executors do not need access to the file."""
    return PieceTransducer(PieceModel.read(model_path))


def encode_pieces(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Tokenise each text, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original).

    No BOS or EOS token is added. Null and empty texts have no ids. Each row is encoded independently and in full.
    """

    def encode(texts: pa.Array) -> list:
        ids = transducer.encode(texts)
        return [ids.to_lists(), ids.lengths, pc.equal(transducer.decode(ids), texts)]

    return annotate(
        docs, encode, "ids array<int>, n_tokens long, round_trip boolean", CHUNK_BYTES
    )


def decode_pieces(encoded: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Null or empty arrays decode to an empty string. Null or out-of-range ids map to the unknown token.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(transducer.surfaces)), ids, transducer.unknown
        )
        return transducer.decode(
            Ragged(
                ids,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            )
        )

    return encoded.withColumn("text", decode("ids"))
