"""Scalar functions for lenient casts, partition paths, strict JSON parsing, text cleanup and PDF text extraction."""
