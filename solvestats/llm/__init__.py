"""Preparing text for language-model training: filtering, de-duplication,
secret and licence scans, sharding, packing, tokenising, vector search, hard
negatives and repair of conversations.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to stored tables.  Nothing outside this subpackage
imports it.
"""
