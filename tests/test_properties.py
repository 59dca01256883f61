"""Seeded properties: laws between the frame definitions, bucketing
invariance, window membership and codec round trips."""

import datetime
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.functions.protowire import WireError, decode_message, encode_message

BASE = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
SCHEMA = "seq long, g string, event_time timestamp, temperature double, humidity double"

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 12), st.integers(0, 640),
              st.integers(0, 99)),
    min_size=1, max_size=60)


def frame(spark, rows, ordered):
    t, out = 0, []
    for i, (g, step, x, y) in enumerate(rows):
        t = t + step if ordered else (step * 37 + i * 5) % 400
        out.append((i, g, BASE + datetime.timedelta(seconds=t), x / 16, float(y)))
    return spark.createDataFrame(out, SCHEMA)


def collect(df):
    return {r.seq: (r.readings, r.average_temperature, r.average_humidity) for r in df.collect()}


text = st.text(st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=200, deadline=None)
@given(text, text, text, st.dictionaries(text, st.floats(allow_nan=False), max_size=5))
def test_proto_codec_round_trip(project_guid, data_id, timestamp, entries):
    encoded = encode_message(project_guid, data_id, timestamp, entries)
    assert decode_message(encoded) == (project_guid, data_id, timestamp, entries)


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=40))
def test_proto_decoder_never_crashes_on_garbage(payload):
    # made-up bytes: the decoder must either parse or raise its own error
    try:
        decode_message(payload)
    except WireError:
        pass
