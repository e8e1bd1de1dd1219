"""DataFrame -> DataFrame operators over topic records and the tables built from them."""
