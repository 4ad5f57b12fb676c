"""Dictionary-encode frequent 64-bit hashes as 3-byte codes to reduce shuffle size, since hashes do not compress."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerwright.llm.words import to_byte_buffer

PACKED_SCHEMA = "struct<codes: binary, unlisted: array<long>>"

_CODE_BYTES = 3


@dataclass(frozen=True)
class HashDictionary:
    """Encodes each hash as its 1-based dictionary index. Out-of-dictionary hashes get code 0 and are stored in full."""

    listed: Broadcast

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build a dictionary from a column of distinct hashes. The caller must keep it small enough to broadcast."""
        hashes = df.select(column).toArrow()[column].to_numpy()
        if len(hashes) >= 256**_CODE_BYTES:
            raise ValueError(
                f"{len(hashes)} hashes are too many for codes of {_CODE_BYTES} bytes"
            )
        return cls(df.sparkSession.sparkContext.broadcast(pd.Index(np.unique(hashes))))

    def pack(
        self, hashes: np.ndarray, indices: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Encode ``hashes[indices]`` as ``PACKED_SCHEMA`` structs, one per range between consecutive ``offsets``."""
        codes = (self.listed.value.get_indexer(hashes) + 1).astype("<u4")[indices]
        data = codes.view(np.uint8).reshape(-1, 4)[:, :_CODE_BYTES].tobytes()
        buffers = [
            None,
            pa.py_buffer((_CODE_BYTES * offsets).astype(np.int32)),
            pa.py_buffer(data),
        ]
        misses = np.flatnonzero(codes == 0)
        fields = {
            "codes": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
            "unlisted": pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets), hashes[indices[misses]]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Decode packed structs into a flat array of hashes."""
        data = to_byte_buffer(packed.field("codes").cast(pa.binary()))[0].reshape(
            -1, _CODE_BYTES
        )
        codes = np.pad(data, ((0, 0), (0, 4 - _CODE_BYTES))).view("<u4").ravel()
        hashes = np.empty(len(codes), np.int64)
        in_dictionary = codes > 0
        hashes[in_dictionary] = self.listed.value.to_numpy()[codes[in_dictionary] - 1]
        hashes[~in_dictionary] = packed.field("unlisted").flatten().to_numpy()
        return hashes
