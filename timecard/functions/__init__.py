"""Column expressions: instants, attendee fields, event text, trigger payloads."""
