"""Generic distributed operators, independent of the transport domain."""
