"""A corpus-wide Kneser-Ney trigram model, stored as a sharded Elias-Fano trie."""
