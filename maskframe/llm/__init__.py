"""Preparation of training text at corpus scale: near-duplicate and substring removal, quality
rules, web page and archive extraction, token counts, source mixing, sharding and packing."""
