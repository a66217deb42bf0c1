"""Operators that turn a raw corpus into training data. The rest of the package does not depend on them."""
