"""Graph algorithms over near-duplicate pairs."""
