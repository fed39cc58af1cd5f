"""Graph analysis jobs for teams, player listings and trades."""
