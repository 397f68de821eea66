"""Mail sources and sinks: Parquet tables, stores, .eml directory trees and IMAP servers."""
