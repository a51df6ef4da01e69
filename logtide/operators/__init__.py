"""DataFrame-to-DataFrame operators: parsing, reports, geography, replies, sessions."""
