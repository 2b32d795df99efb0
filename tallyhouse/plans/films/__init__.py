"""Film catalogue jobs: cleaning of the movies and credits exports, rankings, and chart datasets."""
