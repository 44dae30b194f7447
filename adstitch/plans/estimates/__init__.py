"""Approximate jobs that use sketches and sampling where exact computation is too expensive."""
