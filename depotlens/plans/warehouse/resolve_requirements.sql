-- uses: cleaned_requirements, build_module
SELECT r.distribution, module, m.distribution AS dependency, r.version, phase, core
FROM cleaned_requirements r JOIN build_module m USING (module)
