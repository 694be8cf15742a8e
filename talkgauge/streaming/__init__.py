"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

None of them sets a watermark: results can arrive days late and some have timestamps far in the
future, so a watermark would silently drop rows. State is kept in persistent tables instead,
bucketed so that a micro-batch reads only the buckets it touches.
"""
