"""Domain-independent DataFrame operations that tolerate data skew."""
