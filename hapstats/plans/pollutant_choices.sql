-- needs: carcinogens
SELECT DISTINCT parameter FROM carcinogens
