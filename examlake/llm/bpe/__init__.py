"""Byte-pair encoding (BPE) and decoding, using speculative tokenization with verification."""
