"""Column expressions: time parsing and formatting, text-to-number reads, message coding."""

from adfunnel.functions.times import (DEFAULT_MARK, date_text, event_time, format_event_time,
                                      iso_time, time_literal)
from adfunnel.functions.values import decimal_text, int_text
from adfunnel.functions.messages import (decode_event_json, encode_event_json, is_json_object,
                                         message_key, normalize_bid)

__all__ = ["DEFAULT_MARK", "date_text", "event_time", "format_event_time", "iso_time", "time_literal",
           "decimal_text", "int_text", "decode_event_json", "encode_event_json", "is_json_object",
           "message_key", "normalize_bid"]
