"""I/O for tables, labeled text files, stored trees and staging directories."""
